-- Rows copied per operational table.
SELECT 'persona' AS table_name, count(*) AS rows_copied FROM persona
UNION ALL
SELECT 'doctores' AS table_name, count(*) AS rows_copied FROM doctores
UNION ALL
SELECT 'paciente' AS table_name, count(*) AS rows_copied FROM paciente
UNION ALL
SELECT 'ficha_consulta' AS table_name, count(*) AS rows_copied FROM ficha_consulta
UNION ALL
SELECT 'cita' AS table_name, count(*) AS rows_copied FROM cita
UNION ALL
SELECT 'facturas' AS table_name, count(*) AS rows_copied FROM facturas
UNION ALL
SELECT 'tratamientos' AS table_name, count(*) AS rows_copied FROM tratamientos
UNION ALL
SELECT 'tratamiento_medicamento' AS table_name, count(*) AS rows_copied FROM tratamiento_medicamento
UNION ALL
SELECT 'medicamentos' AS table_name, count(*) AS rows_copied FROM medicamentos
