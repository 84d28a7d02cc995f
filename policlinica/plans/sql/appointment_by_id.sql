-- The stray appointment 0.
SELECT * FROM cita WHERE id_cita = 0
