-- Patient dimension: patients joined to their person, birth number read as a date.
SELECT p.id_paciente AS paciente_id, p.rut, pe.nombre, pe.apellido, p.direccion,
       CASE WHEN pe.fecha_nacimiento BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(pe.fecha_nacimiento AS VARCHAR), '%Y%m%d') AS DATE) END AS fecha_nacimiento,
       pe.telefono
FROM paciente p JOIN persona pe ON pe.id_persona = p.id_persona
