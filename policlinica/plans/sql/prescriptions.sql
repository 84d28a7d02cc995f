-- Medications given per consultation record, with dosage and frequency.
SELECT fc.nombre AS Nombre_Paciente, fc.medicamento AS Medicamento, m.nombre_medicamento AS Nombre_medicamento,
       tm.dosis_indica AS Dosis_indica, tm.frecuencia AS Frecuencia
FROM ficha_consulta fc JOIN medicamentos m ON m.ficha_consulta_id_ficha_consulta = fc.id_ficha_consulta
JOIN tratamiento_medicamento tm ON tm.id = m.tratamiento_medicamento_id
