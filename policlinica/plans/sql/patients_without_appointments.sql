-- Stored patients with no appointment by either link.
SELECT p.id_paciente, p.rut FROM paciente p
WHERE p.id_paciente NOT IN (SELECT fc.id_paciente FROM cita c JOIN ficha_consulta fc ON fc.id_ficha_consulta = c.id_ficha_consulta
                            WHERE fc.id_paciente IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM cita c WHERE c.id_cita = p.id_cita)
