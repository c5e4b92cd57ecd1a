-- Runs of calendar days on which an item's stock is 0 or less, day by day.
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
), days AS (
  SELECT codigo, fecha, sum(movimiento) AS cambio,
         sum(CASE WHEN ledger = 'salidas' THEN -movimiento ELSE 0 END) AS pedido
  FROM signed GROUP BY codigo, fecha
), calendar AS (
  SELECT codigo, CAST(unnest(range(min(fecha), (SELECT max(fecha) FROM signed) + 1, INTERVAL 1 DAY)) AS DATE) AS fecha
  FROM signed GROUP BY codigo
), levels AS (
  SELECT codigo, fecha, COALESCE(pedido, 0) AS pedido,
         sum(COALESCE(cambio, 0)) OVER (PARTITION BY codigo ORDER BY fecha) AS saldo
  FROM calendar LEFT JOIN days USING (codigo, fecha)
), runs AS (
  SELECT *, fecha - CAST(row_number() OVER (PARTITION BY codigo ORDER BY fecha) AS INTEGER) AS racha
  FROM levels WHERE saldo <= 0
)
SELECT codigo, min(fecha) AS desde,
       CASE WHEN max(fecha) < (SELECT max(fecha) FROM signed) THEN max(fecha) END AS hasta,
       CAST(count(*) AS INTEGER) AS dias, sum(pedido) AS pedido, min(saldo) AS saldo_minimo
FROM runs GROUP BY codigo, racha
