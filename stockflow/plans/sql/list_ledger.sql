-- The issues ledger in insertion order with 1-based positions.
SELECT *, row_number() OVER (ORDER BY id) AS posicion FROM salidas
