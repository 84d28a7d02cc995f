-- Typed birth dates (no stripping, no range check) for every patient-feed row.
WITH s AS (SELECT seq, fecha_nacimiento, CASE WHEN regexp_full_match(fecha_nacimiento, '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') AND substring(fecha_nacimiento, 1, 4) <> '0000'
     THEN CAST(try_strptime(substring(fecha_nacimiento, 1, 4) || lpad(regexp_extract(fecha_nacimiento, '^[0-9]{4}[-/]([0-9]{1,2})', 1), 2, '0')
                            || lpad(regexp_extract(fecha_nacimiento, '([0-9]{1,2})$', 1), 2, '0'), '%Y%m%d') AS DATE) END AS d FROM lote_pacientes)
SELECT seq, fecha_nacimiento, d AS birth_date, CASE WHEN d IS NULL THEN 'fecha_nacimiento' END AS reject_reason FROM s
