-- Mobile phones without spaces and hyphens, '+56' kept.
WITH s AS (SELECT seq, telefono, replace(replace(regexp_replace(telefono, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'), ' ', ''), '-', '') AS t FROM lote_pacientes)
SELECT seq, telefono, CASE WHEN regexp_full_match(t, '(\+56)?9[0-9]{8,}') THEN t END AS telefono_norm,
       CASE WHEN coalesce(regexp_full_match(t, '(\+56)?9[0-9]{8,}'), false) THEN NULL ELSE 'telefono' END AS reject_reason
FROM s
