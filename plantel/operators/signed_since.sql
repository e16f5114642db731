-- Rows signed on or after the cutoff.
SELECT seq, fichado FROM futbolistas WHERE fichado >= DATE '2022-07-22'
