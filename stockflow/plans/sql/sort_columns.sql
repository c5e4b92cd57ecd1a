-- Receipts by supplier (binary order, NULLs last), ties by id.
SELECT id, proveedor, row_number() OVER (ORDER BY proveedor COLLATE "binary" ASC NULLS LAST, id) AS posicion FROM ingresos
