-- Failures and issued parts per transport line and month.
WITH jobs AS (
  SELECT l.location AS linea, strftime(u.reported_at, '%Y-%m') AS mes, 1 AS incidentes,
         downtime_minutes AS minutos_parada, 0 AS salidas, 0 AS cantidad, 0 AS valor
  FROM unplanned u JOIN work_orders w ON w.id = u.fk_work_order JOIN locations l ON l.id = w.fk_line
), parts AS (
  SELECT linea, strftime(CASE WHEN regexp_full_match(trim(fecha_salida), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_salida), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END, '%Y-%m') AS mes, 0, 0, 1,
         COALESCE(CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(cantidad) AS DECIMAL(38,8)) END, 0),
         COALESCE(CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(total) AS DECIMAL(38,8)) END, 0)
  FROM salidas
), named AS (
  SELECT * REPLACE (trim(regexp_replace(lower(trim(linea)), '^linea ', '')) AS linea)
  FROM (SELECT * FROM jobs UNION ALL SELECT * FROM parts)
)
SELECT linea, mes, CAST(sum(incidentes) AS BIGINT) AS incidentes,
       CAST(COALESCE(sum(minutos_parada), 0) AS BIGINT) AS minutos_parada, CAST(sum(salidas) AS BIGINT) AS salidas,
       CAST(sum(cantidad) AS DOUBLE) AS cantidad, CAST(sum(valor) AS DOUBLE) AS valor
FROM named WHERE linea NOT IN ('', 'nan') AND mes IS NOT NULL GROUP BY linea, mes
