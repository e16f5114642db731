-- Names whose rows disagree in the other eight fields.
SELECT nombre, count(*) AS filas,
       count(DISTINCT (posicion, edad, altura, pie, fichado, equipo_anterior, valor_mercado, equipo)) AS variantes,
       list_sort(list(seq)) AS seqs
FROM futbolistas WHERE nombre IS NOT NULL
GROUP BY nombre
HAVING count(DISTINCT (posicion, edad, altura, pie, fichado, equipo_anterior, valor_mercado, equipo)) >= 2
