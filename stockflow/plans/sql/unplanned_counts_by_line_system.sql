-- Jobs, open jobs and downtime per line, system and report month.
WITH j AS (
SELECT u.id, u.fk_work_order, u.fk_asset, u.reported_at, u.closed_at, u.description,
       u.downtime_minutes, u.status, line.location AS linea, s.name, s.tag, place.location,
       place.location_code, c.name AS Categoria, sy.name AS sistema, sub.name AS subsistema
FROM unplanned u
JOIN work_orders w ON u.fk_work_order = w.id
JOIN classifiers c ON w.fkc_work_order_type = c.id
JOIN assets a ON u.fk_asset = a.id
JOIN base b ON a.fk_base = b.id
JOIN structures s ON b.fk_structure = s.id
JOIN locations place ON b.fk_location = place.id
JOIN locations line ON w.fk_line = line.id
JOIN subsystems sub ON s.fk_subsystem = sub.id
JOIN systems sy ON sub.fk_system = sy.id
)
SELECT linea, sistema, strftime(reported_at, '%Y-%m') AS mes, count(*) AS incidentes,
       count(*) FILTER (WHERE closed_at IS NULL) AS abiertas, CAST(COALESCE(sum(downtime_minutes), 0) AS BIGINT) AS minutos_parada
FROM j GROUP BY 1, 2, 3
