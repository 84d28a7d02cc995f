-- Bookings with valid patient and doctor numbers, flagged when either names nobody.
WITH e AS (SELECT DISTINCT seq, regexp_replace(id_paciente, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS p, regexp_replace(id_doctor, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS d FROM lote_citas),
n AS (SELECT seq, TRY_CAST(p AS BIGINT) AS id_paciente, TRY_CAST(d AS BIGINT) AS id_doctor FROM e
      WHERE regexp_full_match(p, '[0-9]+') AND regexp_full_match(d, '[0-9]+'))
SELECT seq, id_paciente, id_doctor,
       CASE WHEN id_paciente NOT IN (SELECT id_paciente FROM paciente) THEN 'paciente_unknown'
            WHEN id_doctor NOT IN (SELECT id_doctor FROM doctores) THEN 'doctor_unknown' END AS reject_reason
FROM n WHERE id_paciente IS NOT NULL AND id_doctor IS NOT NULL
