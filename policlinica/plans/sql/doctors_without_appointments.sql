-- Doctors with no appointment, with their invoice and treatment counts.
SELECT d.id_doctor, d.especialidad,
       (SELECT count(*) FROM facturas f WHERE f.doctores_id_doctor = d.id_doctor) AS invoices,
       (SELECT count(*) FROM tratamientos t WHERE t.doctores_id_doctor = d.id_doctor) AS treatments
FROM doctores d WHERE d.id_doctor NOT IN (SELECT id_doctor FROM cita WHERE id_doctor IS NOT NULL)
