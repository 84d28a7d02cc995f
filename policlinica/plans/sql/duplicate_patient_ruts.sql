-- RUT bodies held by more than one stored patient.
WITH b AS (SELECT id_paciente, split_part(replace(regexp_replace(rut, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'), '.', ''), '-', 1) AS v FROM paciente),
k AS (SELECT id_paciente, regexp_replace(v, '^0+', '') AS rut_body FROM b WHERE regexp_full_match(v, '[0-9]{7,8}'))
SELECT rut_body, count(*) AS patients, list(id_paciente ORDER BY id_paciente) AS id_pacientes
FROM k GROUP BY rut_body HAVING count(*) >= 2
