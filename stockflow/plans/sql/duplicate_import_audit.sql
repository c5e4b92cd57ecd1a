-- Groups of issue rows equal in every column but the key.
SELECT min(id) AS id_primero, count(*) AS copias, codigo_salida, codigo, item, fecha_salida, cantidad
FROM salidas GROUP BY sistema, codigo_salida, fecha_salida, codigo_solicitud, fecha_solicitud, tipo, partida, proveedor, ci, nombre, gerencia, departamento, cargo, aclaracion, ubicacion, codigo, codigo_anterior, id_proveedor, item, unidad, grupo, subgrupo, cantidad, punitario, total, linea
HAVING count(*) >= 2
