-- Held numbers another player of the same team also holds.
WITH first_row AS (
  SELECT nombre, (list(equipo ORDER BY seq))[1] AS equipo FROM futbolistas WHERE nombre IS NOT NULL GROUP BY nombre
), t AS (
  SELECT DISTINCT d.jugador, d.dorsal, f.equipo FROM dorsales d JOIN first_row f ON f.nombre = d.jugador
  WHERE d.dorsal IS NOT NULL AND f.equipo IS NOT NULL
)
SELECT a.jugador, a.dorsal, a.equipo FROM t a
WHERE EXISTS (SELECT 1 FROM t b WHERE b.equipo = a.equipo AND b.dorsal = a.dorsal AND b.jugador <> a.jugador)
