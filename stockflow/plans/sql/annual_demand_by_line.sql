-- Yearly need per line and item, rounded up, one window for all lines.
WITH scoped AS (
  SELECT id, codigo, item, linea,
         CASE WHEN regexp_full_match(fecha_salida, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(fecha_salida, '%d/%m/%Y') AS DATE) END AS fecha,
         COALESCE(CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(TRY_CAST(trim(cantidad) AS DOUBLE) AS DECIMAL(28,8)) END, 0) AS qty
  FROM salidas
  WHERE starts_with(codigo, '6-06-') AND gerencia = 'GERENCIA DE OPERACION Y MANTENIMIENTO'
), dated AS (SELECT * FROM scoped WHERE codigo IS NOT NULL AND fecha IS NOT NULL),
lined AS (SELECT * FROM dated WHERE linea IS NOT NULL),
span AS (SELECT date_diff('day', min(fecha), max(fecha)) + 1 AS d FROM lined)
SELECT linea, codigo, item, CAST(sum(qty) AS DOUBLE) AS consumo_periodo,
       CAST(ceil(sum(qty) * 365 / max(span.d)) AS BIGINT) AS necesidad_anual
FROM lined, span
WHERE item IS NOT NULL
GROUP BY linea, codigo, item
