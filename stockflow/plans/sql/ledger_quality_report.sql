-- Unreadable dates and quantities, empty codes and repeated rows per ledger.
SELECT 'salidas' AS ledger, count(*) AS filas,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(fecha_salida, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(fecha_salida, '%d/%m/%Y') AS DATE) END) IS NULL) AS sin_fecha_estricta,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(fecha_salida), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_salida), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END) IS NULL) AS sin_fecha,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(trim(cantidad) AS DOUBLE) AS DECIMAL(28,8)) END) IS NULL) AS cantidad_invalida,
       count(*) FILTER (WHERE codigo IS NULL OR trim(codigo) = '' OR codigo = 'nan') AS codigo_vacio,
       (SELECT CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM salidas GROUP BY sistema, codigo_salida, fecha_salida, codigo_solicitud, fecha_solicitud, tipo, partida, proveedor, ci, nombre, gerencia, departamento, cargo, aclaracion, ubicacion, codigo, codigo_anterior, id_proveedor, item, unidad, grupo, subgrupo, cantidad, punitario, total, linea)) AS copias
FROM salidas
UNION ALL
SELECT 'ingresos' AS ledger, count(*) AS filas,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(fecha_ingreso, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(fecha_ingreso, '%d/%m/%Y') AS DATE) END) IS NULL) AS sin_fecha_estricta,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(fecha_ingreso), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_ingreso), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_ingreso), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_ingreso), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END) IS NULL) AS sin_fecha,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(trim(cantidad) AS DOUBLE) AS DECIMAL(28,8)) END) IS NULL) AS cantidad_invalida,
       count(*) FILTER (WHERE codigo IS NULL OR trim(codigo) = '' OR codigo = 'nan') AS codigo_vacio,
       (SELECT CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM ingresos GROUP BY sistema, tipo, fecha_ingreso, codigo_ingreso, estado, motivo, gerencia, departamento, ubicacion, gasto, partida, proveedor, codigo, codigo_anterior, item, unidad, grupo, subgrupo, cantidad, punitario, total, impuesto, calculado)) AS copias
FROM ingresos
