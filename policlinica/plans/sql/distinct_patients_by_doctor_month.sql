-- Distinct patients per doctor and month (exact; the job estimates it).
WITH own AS (
  SELECT c.id_cita, fc.id_paciente, c.id_doctor, c.estado, c.fecha,
         CASE WHEN c.fecha BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(c.fecha AS VARCHAR), '%Y%m%d') AS DATE) END AS fecha_date
  FROM cita c JOIN ficha_consulta fc ON fc.id_ficha_consulta = c.id_ficha_consulta
  WHERE fc.id_paciente IN (SELECT id_paciente FROM paciente))
SELECT id_doctor, CAST(year(fecha_date) AS INTEGER) AS anio, CAST(month(fecha_date) AS INTEGER) AS mes,
       CAST(count(DISTINCT id_paciente) AS DOUBLE) AS patients_est
FROM own WHERE id_doctor IS NOT NULL AND fecha_date IS NOT NULL GROUP BY 1, 2, 3
