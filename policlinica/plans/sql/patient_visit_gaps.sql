-- Days since the same patient's previous dated appointment.
WITH own AS (
  SELECT c.id_cita, fc.id_paciente, c.id_doctor, c.estado, c.fecha,
         CASE WHEN c.fecha BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(c.fecha AS VARCHAR), '%Y%m%d') AS DATE) END AS fecha_date
  FROM cita c JOIN ficha_consulta fc ON fc.id_ficha_consulta = c.id_ficha_consulta
  WHERE fc.id_paciente IN (SELECT id_paciente FROM paciente))
SELECT id_cita, id_paciente, fecha_date AS fecha,
       CAST(date_diff('day', lag(fecha_date) OVER (PARTITION BY id_paciente ORDER BY fecha_date, id_cita), fecha_date) AS INTEGER)
         AS days_since_previous
FROM own WHERE fecha_date IS NOT NULL
