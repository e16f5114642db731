-- Signings since the cutoff per foot and month; means rounded once from exact sums.
WITH b AS (
  SELECT * FROM futbolistas
  WHERE fichado >= DATE '2022-07-22' AND valor_mercado IS NOT NULL AND edad IS NOT NULL AND altura IS NOT NULL AND pie IS NOT NULL
), g AS (
  SELECT pie, date_trunc('month', fichado)::DATE AS mes, count(*) AS qty, sum(edad)::HUGEINT AS se,
         sum(CAST(altura * 100 AS BIGINT))::HUGEINT AS sa, max(valor_mercado) AS mv
  FROM b GROUP BY ALL
)
SELECT pie, mes, qty,
       CAST(((20 * se + qty) // (2 * qty)) / 10.0 AS DECIMAL(5,1)) AS prom_edad,
       CAST(((2 * sa + qty) // (2 * qty)) / 100.0 AS DECIMAL(5,2)) AS prom_alt,
       CAST(round(mv, 0) AS DECIMAL(15,0)) AS max_valor
FROM g
