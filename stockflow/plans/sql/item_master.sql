-- The latest usable description, unit, group and budget line of every item code.
WITH movements AS (
  SELECT 'ingresos' AS ledger, id, trim(codigo) AS codigo, item, unidad, grupo, subgrupo, partida,
         CASE WHEN regexp_full_match(trim(fecha_ingreso), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_ingreso), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_ingreso), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_ingreso), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS fecha
  FROM ingresos
  UNION ALL
  SELECT 'salidas', id, trim(codigo), item, unidad, grupo, subgrupo, partida,
         CASE WHEN regexp_full_match(trim(fecha_salida), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_salida), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END
  FROM salidas
)
SELECT codigo,
       (array_agg(item ORDER BY fecha DESC NULLS LAST, ledger, id DESC, item DESC)
          FILTER (WHERE trim(item) NOT IN ('', 'nan')))[1] AS item,
       (array_agg(unidad ORDER BY fecha DESC NULLS LAST, ledger, id DESC, unidad DESC)
          FILTER (WHERE trim(unidad) NOT IN ('', 'nan')))[1] AS unidad,
       (array_agg(grupo ORDER BY fecha DESC NULLS LAST, ledger, id DESC, grupo DESC)
          FILTER (WHERE trim(grupo) NOT IN ('', 'nan')))[1] AS grupo,
       (array_agg(subgrupo ORDER BY fecha DESC NULLS LAST, ledger, id DESC, subgrupo DESC)
          FILTER (WHERE trim(subgrupo) NOT IN ('', 'nan')))[1] AS subgrupo,
       (array_agg(partida ORDER BY fecha DESC NULLS LAST, ledger, id DESC, partida DESC)
          FILTER (WHERE trim(partida) NOT IN ('', 'nan')))[1] AS partida,
       count(DISTINCT item) FILTER (WHERE trim(item) NOT IN ('', 'nan')) AS descripciones,
       min(fecha) AS primera_fecha, max(fecha) AS ultima_fecha,
       bool_or(ledger = 'ingresos') AS en_ingresos, bool_or(ledger = 'salidas') AS en_salidas
FROM movements
WHERE codigo NOT IN ('', 'nan')
GROUP BY codigo
