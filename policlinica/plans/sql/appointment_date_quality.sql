-- Appointments whose day key is missing, not eight digits, or not a real date.
SELECT id_cita, fecha, CASE WHEN fecha IS NULL THEN 'missing' WHEN fecha NOT BETWEEN 10000000 AND 99999999 THEN 'not_eight_digits'
                            ELSE 'not_a_date' END AS problem
FROM cita WHERE CASE WHEN fecha BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(fecha AS VARCHAR), '%Y%m%d') AS DATE) END IS NULL
