-- Lead time and risk factor per trimmed item code; the last row wins.
WITH params AS (
  SELECT codigo, arg_max(lead, row_no) AS lead_time_dias, arg_max(factor, row_no) AS factor_riesgo FROM (
    SELECT row_no, trim(cells[1]) AS codigo,
           CASE WHEN regexp_full_match(trim(cells[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[2]) AS INTEGER) END AS lead,
           CASE WHEN regexp_full_match(trim(cells[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(trim(cells[3]) AS DOUBLE) AS DECIMAL(5,2)) END AS factor
    FROM sheet_rows WHERE path = 'planificacion/parametros_suministro.xlsx' AND row_no > 1)
  WHERE codigo IS NOT NULL AND codigo <> '' GROUP BY codigo)
SELECT codigo, lead_time_dias, factor_riesgo FROM params
