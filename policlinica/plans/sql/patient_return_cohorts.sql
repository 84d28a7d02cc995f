-- Monthly return cohorts.
WITH own AS (
  SELECT c.id_cita, fc.id_paciente, c.id_doctor, c.estado, c.fecha,
         CASE WHEN c.fecha BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(c.fecha AS VARCHAR), '%Y%m%d') AS DATE) END AS fecha_date
  FROM cita c JOIN ficha_consulta fc ON fc.id_ficha_consulta = c.id_ficha_consulta
  WHERE fc.id_paciente IN (SELECT id_paciente FROM paciente))
, m AS (SELECT DISTINCT id_paciente, date_trunc('month', fecha_date) AS month FROM own WHERE fecha_date IS NOT NULL),
c AS (SELECT id_paciente, min(month) AS cohort_month FROM m GROUP BY id_paciente)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month) AS INTEGER) AS month_offset,
       count(DISTINCT m.id_paciente) AS patients
FROM m JOIN c USING (id_paciente) GROUP BY 1, 2
