-- Pairs of doctors with the number of patients they share.
WITH own AS (
  SELECT c.id_cita, fc.id_paciente, c.id_doctor, c.estado, c.fecha,
         CASE WHEN c.fecha BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(c.fecha AS VARCHAR), '%Y%m%d') AS DATE) END AS fecha_date
  FROM cita c JOIN ficha_consulta fc ON fc.id_ficha_consulta = c.id_ficha_consulta
  WHERE fc.id_paciente IN (SELECT id_paciente FROM paciente))
, pd AS (SELECT DISTINCT id_paciente, id_doctor FROM own WHERE id_doctor IS NOT NULL)
SELECT a.id_doctor AS doctor_a, b.id_doctor AS doctor_b, count(*) AS shared_patients
FROM pd a JOIN pd b ON a.id_paciente = b.id_paciente AND a.id_doctor < b.id_doctor GROUP BY 1, 2
