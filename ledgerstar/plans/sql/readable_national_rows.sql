-- The rows of the national sheets that have no unreadable cell, with their numbers by series.
SELECT source, row_no, day, map(list(series), list(number)) AS numbers
FROM national_cells
GROUP BY ALL
HAVING NOT bool_or((period_raw IS NOT NULL AND day IS NULL) OR (text IS NOT NULL AND number IS NULL))
