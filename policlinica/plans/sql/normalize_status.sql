-- Each appointment's raw status and the warehouse status it maps to.
SELECT id_cita, estado,
       CASE WHEN lower(estado) = 'atendida' THEN 'completada' WHEN lower(estado) = 'pendiente' THEN 'agendada'
            WHEN lower(estado) IN ('cancelada', 'no_asistio') THEN lower(estado) ELSE 'agendada' END AS estado_dw
FROM cita
