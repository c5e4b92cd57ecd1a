-- Received quantity per description and its share of the total.
WITH r AS (
  SELECT id, codigo, item, partida, ubicacion,
         CASE WHEN regexp_full_match(trim(fecha_ingreso), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_ingreso), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_ingreso), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_ingreso), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS fecha,
         COALESCE(CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(trim(cantidad) AS DOUBLE) AS DECIMAL(28,8)) END, 0) AS qty,
         CASE WHEN regexp_full_match(trim(punitario), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(trim(punitario) AS DOUBLE) AS DECIMAL(28,8)) END AS punitario
  FROM ingresos
), f AS (SELECT * FROM r WHERE codigo = '6-06-00017' AND fecha BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
g AS (SELECT item, sum(qty) AS q FROM f WHERE item IS NOT NULL GROUP BY item)
SELECT item, CAST(q AS DOUBLE) AS cantidad,
       CASE WHEN (SELECT sum(q) FROM g) = 0 THEN NULL ELSE CAST(q AS DOUBLE) / CAST((SELECT sum(q) FROM g) AS DOUBLE) END AS participacion
FROM g
