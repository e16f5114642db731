-- Held-number rows whose player is unknown.
SELECT jugador, dorsal FROM dorsales d
WHERE NOT EXISTS (SELECT 1 FROM futbolistas f WHERE f.nombre = d.jugador)
