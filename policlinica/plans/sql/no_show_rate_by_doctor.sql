-- Per doctor: outcomes and no-show / cancellation rates.
WITH s AS (
  SELECT id_doctor, CASE WHEN lower(estado) = 'atendida' THEN 'completada' WHEN lower(estado) = 'pendiente' THEN 'agendada'
            WHEN lower(estado) IN ('cancelada', 'no_asistio') THEN lower(estado) ELSE 'agendada' END AS st
  FROM cita WHERE id_doctor IS NOT NULL)
SELECT id_doctor, count(*) AS appointments, count(*) FILTER (WHERE st = 'completada') AS completed,
       count(*) FILTER (WHERE st = 'no_asistio') AS no_shows, count(*) FILTER (WHERE st = 'cancelada') AS cancelled,
       CAST(count(*) FILTER (WHERE st = 'no_asistio') AS DOUBLE) / count(*) AS no_show_rate,
       CAST(count(*) FILTER (WHERE st = 'cancelada') AS DOUBLE) / count(*) AS cancel_rate
FROM s GROUP BY id_doctor
