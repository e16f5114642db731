-- Months of each foot numbered in date order.
WITH b AS (
  SELECT DISTINCT pie, date_trunc('month', fichado)::DATE AS mes FROM futbolistas
  WHERE fichado >= DATE '2022-07-22' AND valor_mercado IS NOT NULL AND edad IS NOT NULL AND altura IS NOT NULL AND pie IS NOT NULL
)
SELECT pie, mes, CAST(row_number() OVER (PARTITION BY pie ORDER BY mes) AS INT) AS n FROM b
