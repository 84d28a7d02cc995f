-- Doctor dimension: doctors joined to their person.
SELECT d.id_doctor AS doctor_id, pe.nombre, pe.apellido, d.especialidad
FROM doctores d JOIN persona pe ON pe.id_persona = d.id_persona
