-- Player rows paired with their held-number rows by exact name.
SELECT f.seq, f.nombre, f.equipo, d.dorsal FROM futbolistas f JOIN dorsales d ON f.nombre = d.jugador
