-- Rows read, written and rejected per operational table when the source is loaded.
SELECT 'persona' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE fecha_nacimiento IS NULL OR CASE WHEN fecha_nacimiento BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(fecha_nacimiento AS VARCHAR), '%Y%m%d') AS DATE) END IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE fecha_nacimiento IS NOT NULL AND CASE WHEN fecha_nacimiento BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(fecha_nacimiento AS VARCHAR), '%Y%m%d') AS DATE) END IS NULL) AS rows_rejected FROM persona
UNION ALL SELECT 'doctores', count(*), count(*), CAST(0 AS BIGINT) FROM doctores
UNION ALL SELECT 'paciente', count(*), count(*), CAST(0 AS BIGINT) FROM paciente
UNION ALL SELECT 'ficha_consulta', count(*), count(*), CAST(0 AS BIGINT) FROM ficha_consulta
UNION ALL SELECT 'cita', count(*), count(*), CAST(0 AS BIGINT) FROM cita
UNION ALL SELECT 'facturas', count(*), count(*), CAST(0 AS BIGINT) FROM facturas
UNION ALL SELECT 'tratamientos', count(*), count(*), CAST(0 AS BIGINT) FROM tratamientos
UNION ALL SELECT 'tratamiento_medicamento', count(*), count(*), CAST(0 AS BIGINT) FROM tratamiento_medicamento
UNION ALL SELECT 'medicamentos', count(*), count(*), CAST(0 AS BIGINT) FROM medicamentos
