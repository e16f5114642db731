-- Moves from previous team to current team.
SELECT equipo_anterior, equipo, count(*) AS filas, CAST(sum(valor_mercado) AS DECIMAL(25,2)) AS valor_total
FROM futbolistas WHERE equipo_anterior IS NOT NULL AND equipo IS NOT NULL
GROUP BY equipo_anterior, equipo
