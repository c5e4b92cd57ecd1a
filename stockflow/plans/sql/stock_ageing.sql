-- What is left of each receipt when issues use up the oldest ones first.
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
), stock AS (
  SELECT codigo, sum(movimiento) AS existencias FROM signed GROUP BY codigo HAVING sum(movimiento) > 0
), received AS (
  SELECT id, codigo, fecha, movimiento AS recibido, existencias,
         COALESCE(sum(movimiento) OVER (PARTITION BY codigo ORDER BY fecha DESC, id DESC, movimiento
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS despues
  FROM signed JOIN stock USING (codigo) WHERE ledger = 'ingresos' AND movimiento > 0
), kept AS (SELECT *, least(recibido, existencias - despues) AS queda FROM received)
SELECT k.id, k.codigo, k.fecha, recibido, queda,
       CAST(date_diff('day', k.fecha, (SELECT max(fecha) FROM signed)) AS INTEGER) AS dias,
       CAST(queda AS DOUBLE) * CAST(p.precio AS DOUBLE) AS valor
FROM kept k JOIN (SELECT id, CASE WHEN regexp_full_match(trim(punitario), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(punitario) AS DECIMAL(38,8)) END AS precio FROM ingresos) p ON p.id = k.id
WHERE queda > 0
