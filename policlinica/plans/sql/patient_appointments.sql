-- Each patient's linked appointment (paciente.id_cita) with reason, doctor's specialty and first name.
SELECT pp.nombre AS Nombre_Paciente, pp.apellido AS Apellido_Paciente, c.fecha AS Fecha_Cita, c.motivo AS Motivo,
       d.especialidad AS Especialidad_Doctor, dp.nombre AS Nombre_Doctor
FROM paciente p JOIN persona pp ON pp.id_persona = p.id_persona
JOIN cita c ON c.id_cita = p.id_cita JOIN doctores d ON d.id_doctor = c.id_doctor
JOIN persona dp ON dp.id_persona = d.id_persona
