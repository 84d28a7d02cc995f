-- Treatment dimension: treatments without their doctor.
SELECT id_tratamientos AS tratamiento_id, descripcion, medicamentos_recetados FROM tratamientos
