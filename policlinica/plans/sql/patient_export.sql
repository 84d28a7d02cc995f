-- Patient dimension with display labels.
SELECT p.id_paciente AS "ID Paciente", p.rut AS "RUT", pe.nombre AS "Nombre", pe.apellido AS "Apellido",
       CASE WHEN pe.fecha_nacimiento BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(pe.fecha_nacimiento AS VARCHAR), '%Y%m%d') AS DATE) END AS "Fecha de Nacimiento",
       p.direccion AS "Dirección", pe.telefono AS "Teléfono"
FROM paciente p JOIN persona pe ON pe.id_persona = p.id_persona
