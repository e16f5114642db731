-- Team and number held by two or more distinct players.
SELECT f.equipo, d.dorsal, list_sort(list(DISTINCT f.nombre)) AS jugadores
FROM futbolistas f JOIN dorsales d ON f.nombre = d.jugador
WHERE f.equipo IS NOT NULL AND d.dorsal IS NOT NULL
GROUP BY f.equipo, d.dorsal HAVING count(DISTINCT f.nombre) >= 2
