-- Roster received before 2022-07-22 UTC, numbered in arrival order; r-th row of a (team, list) pool takes the r-th number,
-- the o-th overflow row of a team takes 12 + o up to 99.
WITH p AS (
  SELECT f.seq, f.recibido, f.nombre, f.equipo, coalesce(q.preferidos, []::INT[]) AS pref
  FROM (SELECT * FROM futbolistas WHERE recibido < TIMESTAMPTZ '2022-07-22 00:00:00+00') f LEFT JOIN posiciones q ON lower(q.posicion) = lower(trim(f.posicion, ' '))
), r AS (
  SELECT *, row_number() OVER (PARTITION BY equipo, pref ORDER BY recibido, seq) AS rk FROM p WHERE equipo IS NOT NULL
), o AS (
  SELECT *, CASE WHEN rk <= len(pref) THEN pref[rk] END AS dp FROM r
), n AS (
  SELECT *, sum(CASE WHEN dp IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY equipo ORDER BY recibido, seq ROWS UNBOUNDED PRECEDING) AS ov FROM o
)
SELECT seq, nombre, equipo, CAST(coalesce(dp, CASE WHEN ov <= 87 THEN 12 + ov END) AS INT) AS dorsal FROM n
UNION ALL
SELECT seq, nombre, equipo, CAST(coalesce(pref[1], 13) AS INT) FROM p WHERE equipo IS NULL
