-- Preferred numbers of each row's position, matched ignoring case and surrounding spaces.
SELECT f.seq, coalesce(q.preferidos, []::INT[]) AS preferidos
FROM futbolistas f LEFT JOIN posiciones q ON lower(q.posicion) = lower(trim(f.posicion, ' '))
