WITH c AS (
  SELECT id_doctor, CAST(try_strptime(CAST(fecha AS VARCHAR), '%Y%m%d') AS DATE) AS fecha FROM cita
  WHERE id_doctor IS NOT NULL AND fecha BETWEEN 10000000 AND 99999999
    AND lower(coalesce(estado, '')) <> 'cancelada'),
per_day AS (SELECT id_doctor, fecha, count(*) AS appointments FROM c WHERE fecha IS NOT NULL GROUP BY 1, 2),
room AS (
  SELECT *, (SELECT coalesce(sum(h.cupo), 0) FROM horario_doctores h
             WHERE h.id_doctor = d.id_doctor AND h.dia_semana = isodow(d.fecha)) AS capacity
  FROM per_day d)
SELECT id_doctor, fecha, appointments, capacity, appointments - capacity AS excess FROM room
WHERE appointments > capacity
