-- Availability of each asset per year: time covered by any stop against the year's length.
WITH parts AS (
  SELECT fk_asset AS asset_id, anio,
         greatest(reported_at, make_timestamp(anio, 1, 1, 0, 0, 0)) AS a,
         least(closed_at, make_timestamp(anio + 1, 1, 1, 0, 0, 0)) AS b
  FROM (SELECT *, unnest(range(year(reported_at), year(closed_at) + 1)) AS anio
        FROM unplanned WHERE closed_at > reported_at)
), edges AS (
  SELECT asset_id, anio, t, sum(step) AS step, sum(greatest(step, 0)) AS n
  FROM (SELECT asset_id, anio, a AS t, 1 AS step FROM parts WHERE b > a
        UNION ALL SELECT asset_id, anio, b, -1 FROM parts WHERE b > a)
  GROUP BY ALL
), spans AS (
  SELECT asset_id, anio, n, sum(step) OVER w AS running,
         epoch_us(lead(t) OVER w) - epoch_us(t) AS micros
  FROM edges WINDOW w AS (PARTITION BY asset_id, anio ORDER BY t)
), yearly AS (
  SELECT asset_id, anio, CAST(sum(n) AS BIGINT) AS paradas,
         CAST(sum(micros) FILTER (WHERE running > 0) AS BIGINT) AS stopped,
         date_diff('day', make_date(anio, 1, 1), make_date(anio + 1, 1, 1)) * 86400000000 AS length
  FROM spans GROUP BY asset_id, anio
)
SELECT asset_id, code, CAST(anio AS INTEGER) AS anio, paradas, stopped / 3600000000 AS horas_parada,
       100 * (1 - stopped / length) AS disponibilidad, 200 * stopped <= length AS cumple
FROM yearly JOIN (SELECT id, min(code) AS code FROM assets GROUP BY id) ON id = asset_id
