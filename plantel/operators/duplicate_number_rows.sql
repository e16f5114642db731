-- Players with more than one held-number row.
SELECT jugador, count(*) AS filas,
       coalesce(list_sort(list_distinct(list(dorsal) FILTER (WHERE dorsal IS NOT NULL))), []::INT[]) AS dorsales
FROM dorsales GROUP BY jugador HAVING count(*) >= 2
