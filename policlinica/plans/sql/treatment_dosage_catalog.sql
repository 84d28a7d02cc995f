-- Per treatment: dosages, medications given under them, distinct normalized medication names.
WITH g AS (
  SELECT tm.tratamientos_id_tratamientos AS t, m.id_medicamento,
         nullif(lower(regexp_replace(nfc_normalize(m.nombre_medicamento),
                '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')), '') AS name
  FROM medicamentos m JOIN tratamiento_medicamento tm ON tm.id = m.tratamiento_medicamento_id)
SELECT t.id_tratamientos, t.descripcion,
       (SELECT count(*) FROM tratamiento_medicamento tm WHERE tm.tratamientos_id_tratamientos = t.id_tratamientos) AS dosages,
       (SELECT count(*) FROM g WHERE g.t = t.id_tratamientos) AS dispensations,
       (SELECT count(DISTINCT name) FROM g WHERE g.t = t.id_tratamientos) AS distinct_medications
FROM tratamientos t
