-- Signings since the cutoff per held number below 13, one count per pair.
WITH b AS (
  SELECT f.*, d.dorsal FROM futbolistas f JOIN dorsales d ON f.nombre = d.jugador
  WHERE f.fichado >= DATE '2022-07-22' AND f.valor_mercado IS NOT NULL AND f.edad IS NOT NULL AND f.altura IS NOT NULL
    AND d.dorsal < 13
), g AS (
  SELECT dorsal, min(fichado) AS fecha_min, count(*) AS qty, sum(edad)::HUGEINT AS se,
         sum(CAST(altura * 100 AS BIGINT))::HUGEINT AS sa, max(valor_mercado) AS mv
  FROM b GROUP BY dorsal
)
SELECT dorsal, fecha_min, qty,
       CAST(((20 * se + qty) // (2 * qty)) / 10.0 AS DECIMAL(5,1)) AS prom_edad,
       CAST(((2 * sa + qty) // (2 * qty)) / 100.0 AS DECIMAL(5,2)) AS prom_alt,
       CAST(round(mv, 0) AS DECIMAL(15,0)) AS max_valor
FROM g
