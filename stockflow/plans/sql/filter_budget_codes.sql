-- Catalogue lines whose code is 31120, 34110 or 39890.
WITH sheet AS (SELECT DISTINCT row_no, cells FROM sheet_rows WHERE path = 'catalogo/partidas.xlsx'),
head AS (SELECT cells AS h FROM sheet WHERE row_no = 1),
cat AS (
  SELECT NULLIF(s.cells[list_position(head.h, 'id')], '') AS id,
         NULLIF(s.cells[list_position(head.h, 'Código')], '') AS codigo,
         NULLIF(s.cells[list_position(head.h, 'Clasificación')], '') AS clasificacion,
         NULLIF(s.cells[list_position(head.h, 'Descripción')], '') AS descripcion,
         NULLIF(s.cells[list_position(head.h, 'Objeto')], '') AS objeto,
         NULLIF(s.cells[list_position(head.h, 'Observación')], '') AS observacion
  FROM sheet s, head
  WHERE s.row_no > 1 AND list_bool_or(list_transform(s.cells, lambda c: c IS NOT NULL AND c <> '')))
SELECT * FROM cat WHERE codigo IN ('31120', '34110', '39890')
