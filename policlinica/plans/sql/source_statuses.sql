-- One raw spelling per case-insensitive status group.
SELECT min(estado) AS Estado FROM cita GROUP BY lower(estado)
