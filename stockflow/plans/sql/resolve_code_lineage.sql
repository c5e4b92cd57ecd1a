-- Code lineages through previous-code links, named by their smallest code.
WITH RECURSIVE pairs AS (
  SELECT CASE WHEN trim(codigo) NOT IN ('', 'nan') THEN trim(codigo) END AS a, CASE WHEN trim(codigo_anterior) NOT IN ('', 'nan') THEN trim(codigo_anterior) END AS b FROM salidas
  UNION ALL SELECT CASE WHEN trim(codigo) NOT IN ('', 'nan') THEN trim(codigo) END, CASE WHEN trim(codigo_anterior) NOT IN ('', 'nan') THEN trim(codigo_anterior) END FROM ingresos),
nodes AS (SELECT a AS node FROM pairs WHERE a IS NOT NULL UNION SELECT b FROM pairs WHERE b IS NOT NULL),
edges AS (SELECT a AS src, b AS dst FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
          UNION SELECT b, a FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL),
reach(node, other) AS (SELECT node, node FROM nodes
  UNION SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src),
roots AS (SELECT node, min(other COLLATE "binary") AS raiz FROM reach GROUP BY node),
lineage AS (SELECT node AS codigo, raiz, count(*) OVER (PARTITION BY raiz) AS miembros FROM roots)
SELECT codigo, raiz, miembros FROM lineage
