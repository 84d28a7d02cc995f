-- Five medications most often given under treatments of each specialty.
WITH g AS (
  SELECT nullif(lower(regexp_replace(nfc_normalize(d.especialidad),
                '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')), '') AS especialidad_norm,
         nullif(lower(regexp_replace(nfc_normalize(m.nombre_medicamento),
                '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')), '') AS medicamento_norm
  FROM medicamentos m JOIN tratamiento_medicamento tm ON tm.id = m.tratamiento_medicamento_id
  JOIN tratamientos t ON t.id_tratamientos = tm.tratamientos_id_tratamientos
  JOIN doctores d ON d.id_doctor = t.doctores_id_doctor),
c AS (SELECT especialidad_norm, medicamento_norm, count(*) AS given FROM g
      WHERE especialidad_norm IS NOT NULL AND medicamento_norm IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY especialidad_norm ORDER BY given DESC, medicamento_norm) AS INTEGER) AS rank FROM c)
SELECT especialidad_norm, rank, medicamento_norm, given FROM r WHERE rank <= 5
