-- Appointment day keys missing from an empty date dimension: every distinct key, NULL once.
SELECT DISTINCT fecha AS fecha_id FROM cita
