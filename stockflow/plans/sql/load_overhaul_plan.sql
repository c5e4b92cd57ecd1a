-- Distinct item code and year pairs of planned major overhauls.
WITH plan AS (
  SELECT DISTINCT trim(cells[1]) AS codigo, TRY_CAST(trim(cells[2]) AS INTEGER) AS anio
  FROM sheet_rows WHERE path = 'planificacion/plan_reparaciones_mayores.xlsx' AND row_no > 1
    AND trim(cells[1]) <> '' AND regexp_full_match(trim(cells[2]), '[+-]?[0-9]+'))
SELECT codigo, anio FROM plan
