-- Distinct patient-feed entries numbered above the current maximum person ID, by seq.
SELECT seq, (SELECT coalesce(max(id_persona), 0) FROM persona) + row_number() OVER (ORDER BY seq) AS id_persona
FROM (SELECT DISTINCT seq FROM lote_pacientes)
