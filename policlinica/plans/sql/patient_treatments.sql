-- Treatments and medications in the record of each patient's linked appointment.
SELECT pe.nombre AS Nombre_Paciente, t.descripcion AS Tratamiento, m.nombre_medicamento AS Nombre_medicamento
FROM paciente p JOIN persona pe ON pe.id_persona = p.id_persona JOIN cita c ON c.id_cita = p.id_cita
JOIN ficha_consulta fc ON fc.id_ficha_consulta = c.id_ficha_consulta
JOIN medicamentos m ON m.ficha_consulta_id_ficha_consulta = fc.id_ficha_consulta
JOIN tratamiento_medicamento tm ON tm.id = m.tratamiento_medicamento_id
JOIN tratamientos t ON t.id_tratamientos = tm.tratamientos_id_tratamientos
