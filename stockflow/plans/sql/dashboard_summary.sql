-- Totals of both ledgers for every choice of item code, store and month.
WITH movements AS (
  SELECT 'ingresos' AS ledger, codigo, COALESCE(ubicacion, '') AS ubicacion,
         strftime(CASE WHEN regexp_full_match(trim(fecha_ingreso), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_ingreso), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_ingreso), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_ingreso), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END, '%Y-%m') AS mes,
         COALESCE(CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(cantidad) AS DECIMAL(38,8)) END, 0) AS cantidad,
         CASE WHEN regexp_full_match(trim(punitario), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(punitario) AS DECIMAL(38,8)) END AS punitario
  FROM ingresos
  UNION ALL
  SELECT 'salidas' AS ledger, codigo, COALESCE(ubicacion, '') AS ubicacion,
         strftime(CASE WHEN regexp_full_match(trim(fecha_salida), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_salida), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END, '%Y-%m') AS mes,
         COALESCE(CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(cantidad) AS DECIMAL(38,8)) END, 0) AS cantidad,
         CASE WHEN regexp_full_match(trim(punitario), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(punitario) AS DECIMAL(38,8)) END AS punitario
  FROM salidas
)
SELECT ledger, grouping(codigo) = 0 AS por_codigo, grouping(ubicacion) = 0 AS por_ubicacion,
       grouping(mes) = 0 AS por_mes, codigo, ubicacion, mes, count(*) AS filas,
       CAST(sum(cantidad) AS DOUBLE) AS cantidad, CAST(max(punitario) AS DOUBLE) AS punitario_maximo
FROM movements GROUP BY ledger, CUBE (codigo, ubicacion, mes)
