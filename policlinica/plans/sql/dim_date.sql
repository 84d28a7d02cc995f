-- Date dimension: one row per distinct appointment day key.
WITH k AS (SELECT DISTINCT fecha AS fecha_id FROM cita WHERE fecha IS NOT NULL),
d AS (SELECT fecha_id, CASE WHEN fecha_id BETWEEN 10000000 AND 99999999
        THEN CAST(try_strptime(CAST(fecha_id AS VARCHAR), '%Y%m%d') AS DATE) END AS fecha FROM k)
SELECT fecha_id, fecha, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
       CAST(day(fecha) AS INTEGER) AS dia, CAST(quarter(fecha) AS INTEGER) AS trimestre, monthname(fecha) AS nombre_mes
FROM d
