-- Rows 31 to 45 of the issues ledger in id order.
SELECT *, row_number() OVER (ORDER BY id) AS posicion FROM salidas QUALIFY posicion BETWEEN 31 AND 45
