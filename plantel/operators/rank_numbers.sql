-- Held numbers below 13 ranked by top rounded value, ties by number.
WITH b AS (
  SELECT d.dorsal, CAST(round(max(f.valor_mercado), 0) AS DECIMAL(15,0)) AS max_valor
  FROM futbolistas f JOIN dorsales d ON f.nombre = d.jugador
  WHERE f.fichado >= DATE '2022-07-22' AND f.valor_mercado IS NOT NULL AND f.edad IS NOT NULL AND f.altura IS NOT NULL AND d.dorsal < 13
  GROUP BY d.dorsal
)
SELECT dorsal, max_valor, CAST(row_number() OVER (ORDER BY max_valor DESC, dorsal) AS INT) AS n FROM b
