-- Every state of every appointment: as exported, then after each log entry that changed something.
WITH s AS (
  SELECT id_cita, NULL AS from_seq, NULL AS changed_at, fecha, motivo, estado, id_doctor, id_ficha_consulta FROM cita
  UNION ALL
  SELECT DISTINCT id_cita, seq, recibido, fecha, motivo, estado, id_doctor, id_ficha_consulta FROM cambios_citas),
c AS (
  SELECT * FROM s
  WINDOW w AS (PARTITION BY id_cita ORDER BY from_seq NULLS FIRST)
  QUALIFY row_number() OVER w = 1
       OR (fecha, motivo, estado, id_doctor, id_ficha_consulta)
          IS DISTINCT FROM lag((fecha, motivo, estado, id_doctor, id_ficha_consulta)) OVER w)
SELECT id_cita, CAST(row_number() OVER w AS INTEGER) AS version, from_seq, lead(from_seq) OVER w AS to_seq,
       changed_at, fecha, motivo, estado, id_doctor, id_ficha_consulta
FROM c WINDOW w AS (PARTITION BY id_cita ORDER BY from_seq NULLS FIRST)
