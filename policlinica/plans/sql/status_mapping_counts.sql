-- Each raw status spelling with its warehouse status and count.
SELECT estado,
       CASE WHEN lower(estado) = 'atendida' THEN 'completada' WHEN lower(estado) = 'pendiente' THEN 'agendada'
            WHEN lower(estado) IN ('cancelada', 'no_asistio') THEN lower(estado) ELSE 'agendada' END AS estado_dw,
       count(*) AS appointments
FROM cita GROUP BY estado
