-- First issue with the sample description: code, description, budget line.
SELECT codigo, item, partida FROM salidas WHERE item = 'Desengrasante dielectrico en aerosol 400 ml' ORDER BY id LIMIT 1
