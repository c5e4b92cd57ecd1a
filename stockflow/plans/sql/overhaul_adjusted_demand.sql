-- Yearly need crossed with the overhaul plan for 2027.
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
  SELECT codigo, item, sum(qty) AS consumo, CAST(sum(qty) AS DOUBLE) AS consumo_periodo,
         CAST(round_even(CAST(sum(qty) AS DOUBLE) * 365 / max(span.d), 0) AS BIGINT) AS necesidad_anual
  FROM dated, span WHERE item IS NOT NULL GROUP BY codigo, item),
plan AS (
  SELECT DISTINCT trim(cells[1]) AS codigo, TRY_CAST(trim(cells[2]) AS INTEGER) AS anio
  FROM sheet_rows WHERE path = 'planificacion/plan_reparaciones_mayores.xlsx' AND row_no > 1
    AND trim(cells[1]) <> '' AND regexp_full_match(trim(cells[2]), '[+-]?[0-9]+')),
flags AS (SELECT codigo, bool_or(anio = 2027) AS en_anio FROM plan GROUP BY codigo)
SELECT d.codigo, d.item, d.necesidad_anual, f.codigo IS NOT NULL AS en_plan, COALESCE(f.en_anio, false) AS overhaul_en_anio,
       f.codigo IS NOT NULL AND NOT COALESCE(f.en_anio, false) AS sobredimensionado,
       CASE WHEN f.codigo IS NOT NULL AND NOT COALESCE(f.en_anio, false) THEN 0 ELSE d.necesidad_anual END AS necesidad_ajustada
FROM demand d LEFT JOIN flags f ON d.codigo = f.codigo
