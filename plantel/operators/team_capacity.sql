-- Squad size and free numbers per team.
WITH first_row AS (
  SELECT nombre, (list(equipo ORDER BY seq))[1] AS equipo FROM futbolistas WHERE nombre IS NOT NULL GROUP BY nombre
), held AS (
  SELECT DISTINCT t.equipo, d.dorsal FROM dorsales d JOIN first_row t ON t.nombre = d.jugador
  WHERE d.dorsal BETWEEN 1 AND 99 AND t.equipo IS NOT NULL
), teams AS (
  SELECT equipo, count(DISTINCT nombre) AS jugadores FROM futbolistas WHERE equipo IS NOT NULL GROUP BY equipo
)
SELECT t.equipo, t.jugadores,
       count(h.dorsal) AS ocupados,
       12 - count(h.dorsal) FILTER (WHERE h.dorsal <= 12) AS libres_preferidos,
       87 - count(h.dorsal) FILTER (WHERE h.dorsal > 12) AS libres_resto
FROM teams t LEFT JOIN held h USING (equipo)
GROUP BY t.equipo, t.jugadores
