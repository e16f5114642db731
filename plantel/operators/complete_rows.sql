-- Rows carrying market value, age and height.
SELECT seq FROM futbolistas WHERE valor_mercado IS NOT NULL AND edad IS NOT NULL AND altura IS NOT NULL
