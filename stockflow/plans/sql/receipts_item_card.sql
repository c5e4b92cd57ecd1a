-- First receipt of the sample item code: code, description, budget line.
SELECT codigo, item, partida FROM ingresos WHERE codigo = '6-06-00017' ORDER BY id LIMIT 1
