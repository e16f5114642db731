-- Every distinct problem of the held numbers.
WITH first_row AS (
  SELECT nombre, (list(equipo ORDER BY seq))[1] AS equipo FROM futbolistas WHERE nombre IS NOT NULL GROUP BY nombre
), t AS (
  SELECT DISTINCT d.jugador, d.dorsal, f.equipo FROM dorsales d JOIN first_row f ON f.nombre = d.jugador
  WHERE d.dorsal IS NOT NULL AND f.equipo IS NOT NULL
), c AS (
  SELECT jugador, count(*) AS n FROM dorsales GROUP BY jugador
)
SELECT DISTINCT * FROM (
  SELECT jugador, dorsal, 'dorsal_nulo' AS regla FROM dorsales WHERE dorsal IS NULL
  UNION ALL SELECT jugador, dorsal, 'dorsal_fuera_de_rango' FROM dorsales WHERE dorsal NOT BETWEEN 1 AND 99
  UNION ALL SELECT jugador, dorsal, 'jugador_desconocido' FROM dorsales d WHERE NOT EXISTS (SELECT 1 FROM futbolistas f WHERE f.nombre = d.jugador)
  UNION ALL SELECT d.jugador, d.dorsal, 'jugador_repetido' FROM dorsales d JOIN c USING (jugador) WHERE c.n > 1
  UNION ALL SELECT a.jugador, a.dorsal, 'dorsal_compartido' FROM t a
    WHERE EXISTS (SELECT 1 FROM t b WHERE b.equipo = a.equipo AND b.dorsal = a.dorsal AND b.jugador <> a.jugador)
)
