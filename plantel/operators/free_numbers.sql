-- Numbers 1..99 nobody of the team holds.
WITH first_row AS (
  SELECT nombre, (list(equipo ORDER BY seq))[1] AS equipo FROM futbolistas WHERE nombre IS NOT NULL GROUP BY nombre
), held AS (
  SELECT DISTINCT t.equipo, d.dorsal FROM dorsales d JOIN first_row t ON t.nombre = d.jugador
  WHERE d.dorsal BETWEEN 1 AND 99 AND t.equipo IS NOT NULL
), teams AS (SELECT DISTINCT equipo FROM futbolistas WHERE equipo IS NOT NULL)
SELECT t.equipo, CAST(s.n AS INT) AS dorsal FROM teams t, range(1, 100) s(n)
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.equipo = t.equipo AND h.dorsal = s.n)
