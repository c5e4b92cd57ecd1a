-- Issues of item group INSUMOS QUIMICOS and budget line 34110.
SELECT * FROM salidas WHERE grupo = 'INSUMOS QUIMICOS' AND partida = '34110'
