-- Plain non-negative integers for the typed appointment, patient and doctor numbers.
WITH s AS (SELECT seq, regexp_replace(id_cita, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS c, regexp_replace(id_paciente, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS p,
                  regexp_replace(id_doctor, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS d FROM lote_citas),
n AS (SELECT seq, CASE WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS id_cita_num,
             CASE WHEN regexp_full_match(p, '[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS id_paciente_num,
             CASE WHEN regexp_full_match(d, '[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS id_doctor_num FROM s)
SELECT *, CASE WHEN id_cita_num IS NULL THEN 'id_cita' WHEN id_paciente_num IS NULL THEN 'id_paciente'
               WHEN id_doctor_num IS NULL THEN 'id_doctor' END AS reject_reason
FROM n
