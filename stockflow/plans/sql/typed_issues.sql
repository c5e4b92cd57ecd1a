-- The issues ledger with dates, decimal amounts and NULL for 'nan'.
SELECT id,
       CASE WHEN sistema = 'nan' THEN NULL ELSE sistema END AS sistema,
       CASE WHEN codigo_salida = 'nan' THEN NULL ELSE codigo_salida END AS codigo_salida,
       CASE WHEN regexp_full_match(trim(fecha_salida), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_salida), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS fecha_salida,
       CASE WHEN codigo_solicitud = 'nan' THEN NULL ELSE codigo_solicitud END AS codigo_solicitud,
       CASE WHEN regexp_full_match(trim(fecha_solicitud), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_solicitud), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_solicitud), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_solicitud), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS fecha_solicitud,
       CASE WHEN tipo = 'nan' THEN NULL ELSE tipo END AS tipo,
       CASE WHEN partida = 'nan' THEN NULL ELSE partida END AS partida,
       CASE WHEN proveedor = 'nan' THEN NULL ELSE proveedor END AS proveedor,
       CASE WHEN ci = 'nan' THEN NULL ELSE ci END AS ci,
       CASE WHEN nombre = 'nan' THEN NULL ELSE nombre END AS nombre,
       CASE WHEN gerencia = 'nan' THEN NULL ELSE gerencia END AS gerencia,
       CASE WHEN departamento = 'nan' THEN NULL ELSE departamento END AS departamento,
       CASE WHEN cargo = 'nan' THEN NULL ELSE cargo END AS cargo,
       CASE WHEN aclaracion = 'nan' THEN NULL ELSE aclaracion END AS aclaracion,
       CASE WHEN ubicacion = 'nan' THEN NULL ELSE ubicacion END AS ubicacion,
       CASE WHEN codigo = 'nan' THEN NULL ELSE codigo END AS codigo,
       CASE WHEN codigo_anterior = 'nan' THEN NULL ELSE codigo_anterior END AS codigo_anterior,
       CASE WHEN id_proveedor = 'nan' THEN NULL ELSE id_proveedor END AS id_proveedor,
       CASE WHEN item = 'nan' THEN NULL ELSE item END AS item,
       CASE WHEN unidad = 'nan' THEN NULL ELSE unidad END AS unidad,
       CASE WHEN grupo = 'nan' THEN NULL ELSE grupo END AS grupo,
       CASE WHEN subgrupo = 'nan' THEN NULL ELSE subgrupo END AS subgrupo,
       COALESCE(CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(round(COALESCE(TRY_CAST(trim(cantidad) AS DECIMAL(38,10)), TRY_CAST(TRY_CAST(trim(cantidad) AS DOUBLE) AS DECIMAL(38,10))), 4) AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS cantidad,
       CASE WHEN regexp_full_match(trim(punitario), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(round(COALESCE(TRY_CAST(trim(punitario) AS DECIMAL(38,10)), TRY_CAST(TRY_CAST(trim(punitario) AS DOUBLE) AS DECIMAL(38,10))), 4) AS DECIMAL(18,4)) END AS punitario,
       CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(round(COALESCE(TRY_CAST(trim(total) AS DECIMAL(38,10)), TRY_CAST(TRY_CAST(trim(total) AS DOUBLE) AS DECIMAL(38,10))), 4) AS DECIMAL(18,4)) END AS total,
       CASE WHEN linea = 'nan' THEN NULL ELSE linea END AS linea
FROM salidas
