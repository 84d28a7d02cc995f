-- Rows whose reference column names a row that does not exist.
SELECT 'doctores' AS table_name, 'id_persona' AS column_name, CAST(id_doctor AS BIGINT) AS row_id, CAST(id_persona AS BIGINT) AS ref_value FROM doctores WHERE id_persona IS NOT NULL AND id_persona NOT IN (SELECT id_persona FROM persona WHERE id_persona IS NOT NULL)
UNION ALL
SELECT 'paciente' AS table_name, 'id_cita' AS column_name, CAST(id_paciente AS BIGINT) AS row_id, CAST(id_cita AS BIGINT) AS ref_value FROM paciente WHERE id_cita IS NOT NULL AND id_cita NOT IN (SELECT id_cita FROM cita WHERE id_cita IS NOT NULL)
UNION ALL
SELECT 'paciente' AS table_name, 'id_persona' AS column_name, CAST(id_paciente AS BIGINT) AS row_id, CAST(id_persona AS BIGINT) AS ref_value FROM paciente WHERE id_persona IS NOT NULL AND id_persona NOT IN (SELECT id_persona FROM persona WHERE id_persona IS NOT NULL)
UNION ALL
SELECT 'cita' AS table_name, 'id_doctor' AS column_name, CAST(id_cita AS BIGINT) AS row_id, CAST(id_doctor AS BIGINT) AS ref_value FROM cita WHERE id_doctor IS NOT NULL AND id_doctor NOT IN (SELECT id_doctor FROM doctores WHERE id_doctor IS NOT NULL)
UNION ALL
SELECT 'cita' AS table_name, 'id_ficha_consulta' AS column_name, CAST(id_cita AS BIGINT) AS row_id, CAST(id_ficha_consulta AS BIGINT) AS ref_value FROM cita WHERE id_ficha_consulta IS NOT NULL AND id_ficha_consulta NOT IN (SELECT id_ficha_consulta FROM ficha_consulta WHERE id_ficha_consulta IS NOT NULL)
UNION ALL
SELECT 'facturas' AS table_name, 'doctores_id_doctor' AS column_name, CAST(id_factura AS BIGINT) AS row_id, CAST(doctores_id_doctor AS BIGINT) AS ref_value FROM facturas WHERE doctores_id_doctor IS NOT NULL AND doctores_id_doctor NOT IN (SELECT id_doctor FROM doctores WHERE id_doctor IS NOT NULL)
UNION ALL
SELECT 'tratamientos' AS table_name, 'doctores_id_doctor' AS column_name, CAST(id_tratamientos AS BIGINT) AS row_id, CAST(doctores_id_doctor AS BIGINT) AS ref_value FROM tratamientos WHERE doctores_id_doctor IS NOT NULL AND doctores_id_doctor NOT IN (SELECT id_doctor FROM doctores WHERE id_doctor IS NOT NULL)
UNION ALL
SELECT 'tratamiento_medicamento' AS table_name, 'tratamientos_id_tratamientos' AS column_name, CAST(id AS BIGINT) AS row_id, CAST(tratamientos_id_tratamientos AS BIGINT) AS ref_value FROM tratamiento_medicamento WHERE tratamientos_id_tratamientos IS NOT NULL AND tratamientos_id_tratamientos NOT IN (SELECT id_tratamientos FROM tratamientos WHERE id_tratamientos IS NOT NULL)
UNION ALL
SELECT 'medicamentos' AS table_name, 'ficha_consulta_id_ficha_consulta' AS column_name, CAST(id_medicamento AS BIGINT) AS row_id, CAST(ficha_consulta_id_ficha_consulta AS BIGINT) AS ref_value FROM medicamentos WHERE ficha_consulta_id_ficha_consulta IS NOT NULL AND ficha_consulta_id_ficha_consulta NOT IN (SELECT id_ficha_consulta FROM ficha_consulta WHERE id_ficha_consulta IS NOT NULL)
UNION ALL
SELECT 'medicamentos' AS table_name, 'tratamiento_medicamento_id' AS column_name, CAST(id_medicamento AS BIGINT) AS row_id, CAST(tratamiento_medicamento_id AS BIGINT) AS ref_value FROM medicamentos WHERE tratamiento_medicamento_id IS NOT NULL AND tratamiento_medicamento_id NOT IN (SELECT id FROM tratamiento_medicamento WHERE id IS NOT NULL)
UNION ALL
SELECT 'ficha_consulta' AS table_name, 'id_paciente' AS column_name, CAST(id_ficha_consulta AS BIGINT) AS row_id, CAST(id_paciente AS BIGINT) AS ref_value FROM ficha_consulta WHERE id_paciente IS NOT NULL AND id_paciente NOT IN (SELECT id_paciente FROM paciente WHERE id_paciente IS NOT NULL)
