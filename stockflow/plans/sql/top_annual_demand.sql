-- The twenty largest yearly needs with 45-character chart labels.
WITH scoped AS (
  SELECT id, codigo, item, linea,
         CASE WHEN regexp_full_match(fecha_salida, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(fecha_salida, '%d/%m/%Y') AS DATE) END AS fecha,
         COALESCE(CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(TRY_CAST(trim(cantidad) AS DOUBLE) AS DECIMAL(28,8)) END, 0) AS qty
  FROM salidas
  WHERE starts_with(codigo, '6-06-') AND gerencia = 'GERENCIA DE OPERACION Y MANTENIMIENTO'
), dated AS (SELECT * FROM scoped WHERE codigo IS NOT NULL AND fecha IS NOT NULL),
span AS (SELECT date_diff('day', min(fecha), max(fecha)) + 1 AS d FROM dated),
demand AS (
  SELECT codigo, item, CAST(sum(qty) AS DOUBLE) AS consumo_periodo,
         CAST(round_even(CAST(sum(qty) AS DOUBLE) * 365 / max(span.d), 0) AS BIGINT) AS necesidad_anual
  FROM dated, span WHERE item IS NOT NULL GROUP BY codigo, item)
SELECT CAST(row_number() OVER (ORDER BY necesidad_anual DESC, codigo, item) AS INTEGER) AS puesto,
       codigo, item,
       CASE WHEN length(item) > 45 THEN substring(item, 1, 45) || '...' ELSE item END AS item_corto,
       consumo_periodo, necesidad_anual
FROM demand
ORDER BY puesto
LIMIT 20
