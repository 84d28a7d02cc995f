-- Patients with name, birth date, address, phone and national ID.
SELECT p.id_paciente AS ID_Paciente, pe.nombre AS Nombre, pe.apellido AS Apellido,
       CASE WHEN pe.fecha_nacimiento BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(pe.fecha_nacimiento AS VARCHAR), '%Y%m%d') AS DATE) END AS Fecha_nacimiento,
       p.direccion AS Direccion, pe.telefono AS Telefono, p.rut AS Rut
FROM paciente p JOIN persona pe ON pe.id_persona = p.id_persona
