-- Where each source appointment ends up in a refresh.
SELECT CASE WHEN fc.id_ficha_consulta IS NULL THEN 'no_record'
            WHEN fc.id_paciente IS NOT NULL AND p.id_paciente IS NULL THEN 'unknown_patient'
            WHEN c.id_doctor IS NOT NULL AND d.id_doctor IS NULL THEN 'unknown_doctor'
            ELSE 'loaded' END AS outcome, count(*) AS appointments
FROM cita c LEFT JOIN ficha_consulta fc ON fc.id_ficha_consulta = c.id_ficha_consulta
LEFT JOIN paciente p ON p.id_paciente = fc.id_paciente LEFT JOIN doctores d ON d.id_doctor = c.id_doctor
GROUP BY 1
