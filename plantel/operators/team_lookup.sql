-- Team of each held number's player: the team of the name's earliest row.
WITH first_row AS (
  SELECT nombre, (list(equipo ORDER BY seq))[1] AS equipo FROM futbolistas WHERE nombre IS NOT NULL GROUP BY nombre
)
SELECT d.jugador, d.dorsal, t.equipo FROM dorsales d LEFT JOIN first_row t ON t.nombre = d.jugador
