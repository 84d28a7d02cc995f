WITH v AS (
  SELECT CAST(try_strptime(CAST(c.fecha AS VARCHAR), '%Y%m%d') AS DATE) AS visit,
         CAST(try_strptime(CAST(a.fecha_reserva AS VARCHAR), '%Y%m%d') AS DATE) AS booked,
         lower(c.estado) = 'no_asistio' AS missed, a.duracion_min
  FROM cita c JOIN agenda_citas a USING (id_cita)
  WHERE lower(c.estado) IN ('atendida', 'no_asistio')
    AND c.fecha BETWEEN 10000000 AND 99999999 AND a.fecha_reserva BETWEEN 10000000 AND 99999999)
SELECT CAST(visit - booked AS INT) AS lead_days, count(*) FILTER (NOT missed) AS completed,
       count(*) FILTER (missed) AS no_shows, count(*) FILTER (missed) / count(*) AS no_show_rate,
       coalesce(sum(duracion_min) FILTER (missed), 0) AS minutes_lost
FROM v WHERE visit IS NOT NULL AND booked IS NOT NULL GROUP BY 1
