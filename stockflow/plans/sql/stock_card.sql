-- Every dated movement of each item, with the stock on hand after it.
WITH movements AS (
  SELECT 'ingresos' AS ledger, id, trim(codigo) AS codigo, cantidad,
         CASE WHEN regexp_full_match(trim(fecha_ingreso), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_ingreso), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_ingreso), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_ingreso), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS fecha
  FROM ingresos
  UNION ALL
  SELECT 'salidas', id, trim(codigo), cantidad,
         CASE WHEN regexp_full_match(trim(fecha_salida), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_salida), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END
  FROM salidas
), signed AS (
  SELECT ledger, id, codigo, fecha,
         CASE ledger WHEN 'ingresos' THEN 1 ELSE -1 END
         * COALESCE(CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(trim(cantidad) AS DECIMAL(38,4)) END, 0) AS movimiento
  FROM movements
  WHERE codigo NOT IN ('', 'nan') AND fecha IS NOT NULL
)
SELECT *, sum(movimiento) OVER (PARTITION BY codigo ORDER BY fecha, ledger, id, movimiento
                                ROWS UNBOUNDED PRECEDING) AS saldo
FROM signed
