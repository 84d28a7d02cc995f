-- Appointments per patient with first and last real visit dates.
WITH own AS (
  SELECT c.id_cita, fc.id_paciente, c.id_doctor, c.estado, c.fecha,
         CASE WHEN c.fecha BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(c.fecha AS VARCHAR), '%Y%m%d') AS DATE) END AS fecha_date
  FROM cita c JOIN ficha_consulta fc ON fc.id_ficha_consulta = c.id_ficha_consulta
  WHERE fc.id_paciente IN (SELECT id_paciente FROM paciente))
SELECT id_paciente, count(*) AS visits, min(fecha_date) AS first_visit, max(fecha_date) AS last_visit FROM own GROUP BY id_paciente
