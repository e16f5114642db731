-- Named rows whose name holds no number.
SELECT seq, nombre FROM futbolistas f
WHERE nombre IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dorsales d WHERE d.jugador = f.nombre)
