-- Letters-only first and last names for every patient-feed row.
WITH s AS (SELECT seq, regexp_replace(nombre, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS n, regexp_replace(apellido, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS a FROM lote_pacientes)
SELECT seq, CASE WHEN regexp_full_match(n, '\p{L}+') THEN n END AS nombre_norm,
       CASE WHEN regexp_full_match(a, '\p{L}+') THEN a END AS apellido_norm,
       CASE WHEN NOT coalesce(regexp_full_match(n, '\p{L}+'), false) THEN 'nombre'
            WHEN NOT coalesce(regexp_full_match(a, '\p{L}+'), false) THEN 'apellido' END AS reject_reason
FROM s
