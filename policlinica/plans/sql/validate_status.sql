-- Typed statuses against the four intake words.
WITH s AS (SELECT seq, estado, lower(regexp_replace(estado, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) AS e FROM lote_citas)
SELECT seq, estado, CASE WHEN e IN ('atendida', 'pendiente', 'cancelada', 'no_asistio') THEN e END AS estado_norm,
       CASE WHEN coalesce(e IN ('atendida', 'pendiente', 'cancelada', 'no_asistio'), false) THEN NULL ELSE 'estado' END AS reject_reason
FROM s
