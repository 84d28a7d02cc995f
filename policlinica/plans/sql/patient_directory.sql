-- Patients with name, national ID, address and phone.
SELECT p.id_paciente AS ID_Paciente, pe.nombre AS Nombre, pe.apellido AS Apellido, p.rut AS Rut,
       p.direccion AS Direccion, pe.telefono AS Telefono
FROM paciente p JOIN persona pe ON pe.id_persona = p.id_persona
