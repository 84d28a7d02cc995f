-- Medications recorded for an appointment after their expiry date.
WITH m AS (SELECT id_medicamento, ficha_consulta_id_ficha_consulta AS f,
                  CAST(try_strptime(CAST(fecha_caducidad AS VARCHAR), '%Y%m%d') AS DATE) AS cad
           FROM medicamentos WHERE fecha_caducidad BETWEEN 10000000 AND 99999999),
c AS (SELECT id_cita, id_ficha_consulta AS f, CAST(try_strptime(CAST(fecha AS VARCHAR), '%Y%m%d') AS DATE) AS d
      FROM cita WHERE fecha BETWEEN 10000000 AND 99999999)
SELECT m.id_medicamento, c.id_cita, c.d AS fecha_cita, m.cad AS fecha_caducidad,
       CAST(date_diff('day', m.cad, c.d) AS INTEGER) AS days_past_expiry
FROM m JOIN c ON c.f = m.f WHERE c.d > m.cad
