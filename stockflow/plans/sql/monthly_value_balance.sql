-- Value received against value issued per month, with the net.
WITH v AS (
  SELECT strftime(CASE WHEN regexp_full_match(trim(fecha_ingreso), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_ingreso), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_ingreso), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_ingreso), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END, '%Y-%m') AS mes, CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(trim(total) AS DOUBLE) AS DECIMAL(28,8)) END AS vi, NULL AS vs FROM ingresos
  UNION ALL
  SELECT strftime(CASE WHEN regexp_full_match(trim(fecha_salida), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_salida), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END, '%Y-%m'), NULL, CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(trim(total) AS DOUBLE) AS DECIMAL(28,8)) END FROM salidas)
SELECT mes, CAST(COALESCE(sum(vi), 0) AS DOUBLE) AS valor_ingresos, CAST(COALESCE(sum(vs), 0) AS DOUBLE) AS valor_salidas,
       CAST(COALESCE(sum(vi), 0) - COALESCE(sum(vs), 0) AS DOUBLE) AS neto
FROM v WHERE mes IS NOT NULL GROUP BY mes
