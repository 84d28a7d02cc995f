-- Persons with birth numbers as dates; rows whose number is not a date are rejected.
SELECT id_persona, nombre, apellido, CASE WHEN fecha_nacimiento BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(fecha_nacimiento AS VARCHAR), '%Y%m%d') AS DATE) END AS fecha_nacimiento, telefono,
       CASE WHEN fecha_nacimiento IS NOT NULL AND CASE WHEN fecha_nacimiento BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(fecha_nacimiento AS VARCHAR), '%Y%m%d') AS DATE) END IS NULL THEN 'fecha_nacimiento' END AS reject_reason
FROM persona
