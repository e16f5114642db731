-- Groups of rows equal in all nine record fields.
SELECT min(seq) AS seq, count(*) AS copias, list_sort(list(seq))[2:] AS repetidas
FROM futbolistas
GROUP BY nombre, posicion, edad, altura, pie, fichado, equipo_anterior, valor_mercado, equipo
HAVING count(*) >= 2
