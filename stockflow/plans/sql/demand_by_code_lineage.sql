-- Yearly need of maintenance chemicals summed per code lineage.
WITH RECURSIVE pairs AS (
  SELECT CASE WHEN trim(codigo) NOT IN ('', 'nan') THEN trim(codigo) END AS a, CASE WHEN trim(codigo_anterior) NOT IN ('', 'nan') THEN trim(codigo_anterior) END AS b FROM salidas
  UNION ALL SELECT CASE WHEN trim(codigo) NOT IN ('', 'nan') THEN trim(codigo) END, CASE WHEN trim(codigo_anterior) NOT IN ('', 'nan') THEN trim(codigo_anterior) END FROM ingresos),
nodes AS (SELECT a AS node FROM pairs WHERE a IS NOT NULL UNION SELECT b FROM pairs WHERE b IS NOT NULL),
edges AS (SELECT a AS src, b AS dst FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
          UNION SELECT b, a FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL),
reach(node, other) AS (SELECT node, node FROM nodes
  UNION SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src),
roots AS (SELECT node, min(other COLLATE "binary") AS raiz FROM reach GROUP BY node),
lineage AS (SELECT node AS codigo, raiz, count(*) OVER (PARTITION BY raiz) AS miembros FROM roots),
scoped AS (
  SELECT trim(codigo) AS codigo, CASE WHEN regexp_full_match(fecha_salida, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(fecha_salida, '%d/%m/%Y') AS DATE) END AS fecha, COALESCE(CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(trim(cantidad) AS DOUBLE) AS DECIMAL(28,8)) END, 0) AS qty
  FROM salidas WHERE starts_with(codigo, '6-06-') AND gerencia = 'GERENCIA DE OPERACION Y MANTENIMIENTO'),
dated AS (SELECT * FROM scoped WHERE fecha IS NOT NULL),
span AS (SELECT date_diff('day', min(fecha), max(fecha)) + 1 AS d FROM dated)
SELECT COALESCE(l.raiz, s.codigo) AS raiz, count(DISTINCT s.codigo) AS codigos, CAST(sum(qty) AS DOUBLE) AS consumo_periodo,
       CAST(round_even(CAST(sum(qty) AS DOUBLE) * 365 / max(span.d), 0) AS BIGINT) AS necesidad_anual
FROM dated s CROSS JOIN span LEFT JOIN lineage l ON s.codigo = l.codigo GROUP BY 1
