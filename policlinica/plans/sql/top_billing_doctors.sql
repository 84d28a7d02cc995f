-- Top ten doctors per year by billed amount.
WITH f AS (
  SELECT CAST(year(try_strptime(CAST(fecha_emision AS VARCHAR), '%Y%m%d')) AS INTEGER) AS anio, doctores_id_doctor AS doctor_id, monto
  FROM facturas WHERE doctores_id_doctor IS NOT NULL AND fecha_emision BETWEEN 10000000 AND 99999999),
t AS (SELECT anio, doctor_id, CAST(coalesce(sum(monto), 0) AS BIGINT) AS monto_total FROM f WHERE anio IS NOT NULL GROUP BY anio, doctor_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY anio ORDER BY monto_total DESC, doctor_id) AS INTEGER) AS rank FROM t)
SELECT r.anio, r.rank, r.doctor_id, dd.nombre, dd.apellido, dd.especialidad, r.monto_total
FROM r LEFT JOIN (SELECT d.id_doctor, pe.nombre, pe.apellido, d.especialidad
                  FROM doctores d JOIN persona pe ON pe.id_persona = d.id_persona) dd ON dd.id_doctor = r.doctor_id
WHERE r.rank <= 10
