-- Teams ranked by top rounded value, ties by name.
WITH b AS (
  SELECT equipo, CAST(round(max(valor_mercado), 0) AS DECIMAL(15,0)) AS max_valor FROM futbolistas
  WHERE fichado >= DATE '2022-07-22' AND valor_mercado IS NOT NULL AND edad IS NOT NULL AND altura IS NOT NULL AND equipo IS NOT NULL
  GROUP BY equipo
)
SELECT equipo, max_valor, CAST(row_number() OVER (ORDER BY max_valor DESC, equipo) AS INT) AS n FROM b
