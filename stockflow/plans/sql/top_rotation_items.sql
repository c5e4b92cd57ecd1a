-- The fifteen most frequently issued maintenance chemical items.
WITH scoped AS (
  SELECT id, codigo, item, linea,
         CASE WHEN regexp_full_match(fecha_salida, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(fecha_salida, '%d/%m/%Y') AS DATE) END AS fecha,
         COALESCE(CASE WHEN regexp_full_match(trim(cantidad), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(TRY_CAST(trim(cantidad) AS DOUBLE) AS DECIMAL(28,8)) END, 0) AS qty
  FROM salidas
  WHERE starts_with(codigo, '6-06-') AND gerencia = 'GERENCIA DE OPERACION Y MANTENIMIENTO'
), dated AS (SELECT * FROM scoped WHERE codigo IS NOT NULL AND fecha IS NOT NULL),
rotation AS (
  SELECT codigo, item, count(*) AS frecuencia_salidas, CAST(sum(qty) AS DOUBLE) AS cantidad_total
  FROM scoped WHERE codigo IS NOT NULL AND item IS NOT NULL GROUP BY codigo, item)
SELECT CAST(row_number() OVER (ORDER BY frecuencia_salidas DESC, codigo, item) AS INTEGER) AS puesto,
       codigo, item, frecuencia_salidas, cantidad_total
FROM rotation
ORDER BY puesto
LIMIT 15
