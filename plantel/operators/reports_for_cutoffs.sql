-- Per-team statistics for every monthly cutoff from 2019-07-01 to 2024-06-01.
WITH c AS (SELECT CAST(d AS DATE) AS dia FROM range(DATE '2019-07-01', DATE '2024-06-02', INTERVAL 1 MONTH) t(d)),
b AS (
  SELECT c.dia, f.* FROM futbolistas f JOIN c ON f.fichado >= c.dia
  WHERE f.valor_mercado IS NOT NULL AND f.edad IS NOT NULL AND f.altura IS NOT NULL AND f.equipo IS NOT NULL
), g AS (
  SELECT dia, equipo, min(fichado) AS fecha_min, count(*) AS qty, sum(edad)::HUGEINT AS se,
         sum(CAST(altura * 100 AS BIGINT))::HUGEINT AS sa, max(valor_mercado) AS mv
  FROM b GROUP BY dia, equipo
)
SELECT dia, equipo, fecha_min, qty,
       CAST(((20 * se + qty) // (2 * qty)) / 10.0 AS DECIMAL(5,1)) AS prom_edad,
       CAST(((2 * sa + qty) // (2 * qty)) / 100.0 AS DECIMAL(5,2)) AS prom_alt,
       CAST(round(mv, 0) AS DECIMAL(15,0)) AS max_valor
FROM g
