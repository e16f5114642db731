-- Rows reusing a name first used by an earlier row.
SELECT seq, nombre, primera_seq FROM (
  SELECT seq, nombre, min(seq) OVER (PARTITION BY nombre) AS primera_seq FROM futbolistas WHERE nombre IS NOT NULL
) WHERE seq > primera_seq
