-- Grid filters: grease items, central store, at least 10 units, 2025.
SELECT * FROM salidas
WHERE contains(lower(item), 'grasa') AND ubicacion = 'ALMACEN CENTRAL'
  AND CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(trim(cantidad) AS DOUBLE) AS DECIMAL(28,8)) END >= 10
  AND (starts_with(fecha_salida, '2025') OR ends_with(fecha_salida, '/2025'))
