-- Patients per age band on 2025-12-31.
WITH d AS (
  SELECT CASE WHEN pe.fecha_nacimiento BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(pe.fecha_nacimiento AS VARCHAR), '%Y%m%d') AS DATE) END AS b
  FROM paciente p JOIN persona pe ON pe.id_persona = p.id_persona),
a AS (SELECT b, CASE WHEN b IS NULL OR b > DATE '2025-12-31' THEN NULL
                     ELSE 2025 - year(b) - CASE WHEN month(b) > 12 OR (month(b) = 12 AND day(b) > 31) THEN 1 ELSE 0 END END AS age
      FROM d)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '0-17' WHEN age < 40 THEN '18-39'
            WHEN age < 65 THEN '40-64' ELSE '65+' END AS band, count(*) AS patients
FROM a GROUP BY 1
