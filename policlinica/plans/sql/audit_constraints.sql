-- Violations of every declared key, reference and length constraint.
SELECT 'persona' AS table_name, 'id_persona' AS column_name, 'pk_null' AS rule, CAST(count(*) FILTER (WHERE id_persona IS NULL) AS BIGINT) AS violations FROM persona
UNION ALL SELECT 'persona', 'id_persona', 'pk_duplicate', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM persona WHERE id_persona IS NOT NULL GROUP BY id_persona HAVING count(*) > 1)
UNION ALL
SELECT 'doctores' AS table_name, 'id_doctor' AS column_name, 'pk_null' AS rule, CAST(count(*) FILTER (WHERE id_doctor IS NULL) AS BIGINT) AS violations FROM doctores
UNION ALL SELECT 'doctores', 'id_doctor', 'pk_duplicate', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM doctores WHERE id_doctor IS NOT NULL GROUP BY id_doctor HAVING count(*) > 1)
UNION ALL
SELECT 'paciente' AS table_name, 'id_paciente' AS column_name, 'pk_null' AS rule, CAST(count(*) FILTER (WHERE id_paciente IS NULL) AS BIGINT) AS violations FROM paciente
UNION ALL SELECT 'paciente', 'id_paciente', 'pk_duplicate', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM paciente WHERE id_paciente IS NOT NULL GROUP BY id_paciente HAVING count(*) > 1)
UNION ALL
SELECT 'ficha_consulta' AS table_name, 'id_ficha_consulta' AS column_name, 'pk_null' AS rule, CAST(count(*) FILTER (WHERE id_ficha_consulta IS NULL) AS BIGINT) AS violations FROM ficha_consulta
UNION ALL SELECT 'ficha_consulta', 'id_ficha_consulta', 'pk_duplicate', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM ficha_consulta WHERE id_ficha_consulta IS NOT NULL GROUP BY id_ficha_consulta HAVING count(*) > 1)
UNION ALL
SELECT 'cita' AS table_name, 'id_cita' AS column_name, 'pk_null' AS rule, CAST(count(*) FILTER (WHERE id_cita IS NULL) AS BIGINT) AS violations FROM cita
UNION ALL SELECT 'cita', 'id_cita', 'pk_duplicate', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM cita WHERE id_cita IS NOT NULL GROUP BY id_cita HAVING count(*) > 1)
UNION ALL
SELECT 'facturas' AS table_name, 'id_factura' AS column_name, 'pk_null' AS rule, CAST(count(*) FILTER (WHERE id_factura IS NULL) AS BIGINT) AS violations FROM facturas
UNION ALL SELECT 'facturas', 'id_factura', 'pk_duplicate', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM facturas WHERE id_factura IS NOT NULL GROUP BY id_factura HAVING count(*) > 1)
UNION ALL
SELECT 'tratamientos' AS table_name, 'id_tratamientos' AS column_name, 'pk_null' AS rule, CAST(count(*) FILTER (WHERE id_tratamientos IS NULL) AS BIGINT) AS violations FROM tratamientos
UNION ALL SELECT 'tratamientos', 'id_tratamientos', 'pk_duplicate', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM tratamientos WHERE id_tratamientos IS NOT NULL GROUP BY id_tratamientos HAVING count(*) > 1)
UNION ALL
SELECT 'tratamiento_medicamento' AS table_name, 'id' AS column_name, 'pk_null' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM tratamiento_medicamento
UNION ALL SELECT 'tratamiento_medicamento', 'id', 'pk_duplicate', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM tratamiento_medicamento WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'medicamentos' AS table_name, 'id_medicamento' AS column_name, 'pk_null' AS rule, CAST(count(*) FILTER (WHERE id_medicamento IS NULL) AS BIGINT) AS violations FROM medicamentos
UNION ALL SELECT 'medicamentos', 'id_medicamento', 'pk_duplicate', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM medicamentos WHERE id_medicamento IS NOT NULL GROUP BY id_medicamento HAVING count(*) > 1)
UNION ALL SELECT 'doctores', 'id_persona', 'fk', count(*) FROM doctores WHERE id_persona IS NOT NULL AND id_persona NOT IN (SELECT id_persona FROM persona WHERE id_persona IS NOT NULL)
UNION ALL SELECT 'paciente', 'id_cita', 'fk', count(*) FROM paciente WHERE id_cita IS NOT NULL AND id_cita NOT IN (SELECT id_cita FROM cita WHERE id_cita IS NOT NULL)
UNION ALL SELECT 'paciente', 'id_persona', 'fk', count(*) FROM paciente WHERE id_persona IS NOT NULL AND id_persona NOT IN (SELECT id_persona FROM persona WHERE id_persona IS NOT NULL)
UNION ALL SELECT 'cita', 'id_doctor', 'fk', count(*) FROM cita WHERE id_doctor IS NOT NULL AND id_doctor NOT IN (SELECT id_doctor FROM doctores WHERE id_doctor IS NOT NULL)
UNION ALL SELECT 'cita', 'id_ficha_consulta', 'fk', count(*) FROM cita WHERE id_ficha_consulta IS NOT NULL AND id_ficha_consulta NOT IN (SELECT id_ficha_consulta FROM ficha_consulta WHERE id_ficha_consulta IS NOT NULL)
UNION ALL SELECT 'facturas', 'doctores_id_doctor', 'fk', count(*) FROM facturas WHERE doctores_id_doctor IS NOT NULL AND doctores_id_doctor NOT IN (SELECT id_doctor FROM doctores WHERE id_doctor IS NOT NULL)
UNION ALL SELECT 'tratamientos', 'doctores_id_doctor', 'fk', count(*) FROM tratamientos WHERE doctores_id_doctor IS NOT NULL AND doctores_id_doctor NOT IN (SELECT id_doctor FROM doctores WHERE id_doctor IS NOT NULL)
UNION ALL SELECT 'tratamiento_medicamento', 'tratamientos_id_tratamientos', 'fk', count(*) FROM tratamiento_medicamento WHERE tratamientos_id_tratamientos IS NOT NULL AND tratamientos_id_tratamientos NOT IN (SELECT id_tratamientos FROM tratamientos WHERE id_tratamientos IS NOT NULL)
UNION ALL SELECT 'medicamentos', 'ficha_consulta_id_ficha_consulta', 'fk', count(*) FROM medicamentos WHERE ficha_consulta_id_ficha_consulta IS NOT NULL AND ficha_consulta_id_ficha_consulta NOT IN (SELECT id_ficha_consulta FROM ficha_consulta WHERE id_ficha_consulta IS NOT NULL)
UNION ALL SELECT 'medicamentos', 'tratamiento_medicamento_id', 'fk', count(*) FROM medicamentos WHERE tratamiento_medicamento_id IS NOT NULL AND tratamiento_medicamento_id NOT IN (SELECT id FROM tratamiento_medicamento WHERE id IS NOT NULL)
UNION ALL SELECT 'persona', 'nombre', 'length', count(*) FILTER (WHERE length(nombre) > 50) FROM persona
UNION ALL SELECT 'persona', 'apellido', 'length', count(*) FILTER (WHERE length(apellido) > 50) FROM persona
UNION ALL SELECT 'persona', 'telefono', 'length', count(*) FILTER (WHERE length(telefono) > 20) FROM persona
UNION ALL SELECT 'doctores', 'especialidad', 'length', count(*) FILTER (WHERE length(especialidad) > 90) FROM doctores
UNION ALL SELECT 'paciente', 'rut', 'length', count(*) FILTER (WHERE length(rut) > 12) FROM paciente
UNION ALL SELECT 'paciente', 'direccion', 'length', count(*) FILTER (WHERE length(direccion) > 100) FROM paciente
UNION ALL SELECT 'ficha_consulta', 'nombre', 'length', count(*) FILTER (WHERE length(nombre) > 20) FROM ficha_consulta
UNION ALL SELECT 'ficha_consulta', 'apellido', 'length', count(*) FILTER (WHERE length(apellido) > 30) FROM ficha_consulta
UNION ALL SELECT 'ficha_consulta', 'medicamento', 'length', count(*) FILTER (WHERE length(medicamento) > 100) FROM ficha_consulta
UNION ALL SELECT 'cita', 'motivo', 'length', count(*) FILTER (WHERE length(motivo) > 250) FROM cita
UNION ALL SELECT 'cita', 'estado', 'length', count(*) FILTER (WHERE length(estado) > 100) FROM cita
UNION ALL SELECT 'facturas', 'estado', 'length', count(*) FILTER (WHERE length(estado) > 200) FROM facturas
UNION ALL SELECT 'tratamientos', 'descripcion', 'length', count(*) FILTER (WHERE length(descripcion) > 250) FROM tratamientos
UNION ALL SELECT 'tratamientos', 'medicamentos_recetados', 'length', count(*) FILTER (WHERE length(medicamentos_recetados) > 80) FROM tratamientos
UNION ALL SELECT 'tratamiento_medicamento', 'dosis_indica', 'length', count(*) FILTER (WHERE length(dosis_indica) > 70) FROM tratamiento_medicamento
UNION ALL SELECT 'tratamiento_medicamento', 'frecuencia', 'length', count(*) FILTER (WHERE length(frecuencia) > 80) FROM tratamiento_medicamento
UNION ALL SELECT 'medicamentos', 'nombre_medicamento', 'length', count(*) FILTER (WHERE length(nombre_medicamento) > 70) FROM medicamentos
