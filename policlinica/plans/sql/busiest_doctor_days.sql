-- The 20 doctor-days with the most appointments.
WITH d AS (
  SELECT id_doctor, CAST(try_strptime(CAST(fecha AS VARCHAR), '%Y%m%d') AS DATE) AS fecha
  FROM cita WHERE id_doctor IS NOT NULL AND fecha BETWEEN 10000000 AND 99999999),
g AS (SELECT id_doctor, fecha, count(*) AS appointments FROM d WHERE fecha IS NOT NULL GROUP BY id_doctor, fecha)
SELECT CAST(row_number() OVER (ORDER BY appointments DESC, id_doctor, fecha) AS INTEGER) AS rank, id_doctor, fecha, appointments
FROM g ORDER BY rank LIMIT 20
