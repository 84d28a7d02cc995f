-- Invoices by payment status beside completed appointments, per doctor and month.
WITH inv AS (
  SELECT doctores_id_doctor AS id_doctor, year(d) AS anio, month(d) AS mes, monto,
         lower(regexp_replace(estado, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) AS estado
  FROM (SELECT *, CASE WHEN fecha_emision BETWEEN 10000000 AND 99999999
                       THEN try_strptime(CAST(fecha_emision AS VARCHAR), '%Y%m%d') END AS d FROM facturas)
  WHERE doctores_id_doctor IS NOT NULL AND d IS NOT NULL),
done AS (
  SELECT id_cita, id_doctor, year(d) AS anio, month(d) AS mes
  FROM (SELECT *, CASE WHEN fecha BETWEEN 10000000 AND 99999999
                       THEN try_strptime(CAST(fecha AS VARCHAR), '%Y%m%d') END AS d FROM cita)
  WHERE id_doctor IS NOT NULL AND d IS NOT NULL AND lower(estado) = 'atendida'),
i AS (SELECT id_doctor, anio, mes, monto, CASE estado WHEN 'pagada' THEN 'paid' WHEN 'pendiente' THEN 'pending'
                                                      WHEN 'anulada' THEN 'voided' ELSE 'other' END AS s FROM inv),
k AS (SELECT id_doctor, anio, mes FROM i UNION SELECT id_doctor, anio, mes FROM done)
SELECT id_doctor, CAST(anio AS INTEGER) AS anio, CAST(mes AS INTEGER) AS mes,
       (SELECT count(*) FROM i WHERE s = 'paid' AND (i.id_doctor, i.anio, i.mes) = (k.id_doctor, k.anio, k.mes)) AS paid,
       (SELECT count(*) FROM i WHERE s = 'pending' AND (i.id_doctor, i.anio, i.mes) = (k.id_doctor, k.anio, k.mes)) AS pending,
       (SELECT count(*) FROM i WHERE s = 'voided' AND (i.id_doctor, i.anio, i.mes) = (k.id_doctor, k.anio, k.mes)) AS voided,
       (SELECT count(*) FROM i WHERE s = 'other' AND (i.id_doctor, i.anio, i.mes) = (k.id_doctor, k.anio, k.mes)) AS other,
       CAST((SELECT coalesce(sum(monto), 0) FROM i WHERE s = 'paid' AND (i.id_doctor, i.anio, i.mes) = (k.id_doctor, k.anio, k.mes)) AS BIGINT) AS paid_amount,
       CAST((SELECT coalesce(sum(monto), 0) FROM i WHERE s = 'pending' AND (i.id_doctor, i.anio, i.mes) = (k.id_doctor, k.anio, k.mes)) AS BIGINT) AS pending_amount,
       CAST((SELECT coalesce(sum(monto), 0) FROM i WHERE s = 'voided' AND (i.id_doctor, i.anio, i.mes) = (k.id_doctor, k.anio, k.mes)) AS BIGINT) AS voided_amount,
       CAST((SELECT coalesce(sum(monto), 0) FROM i WHERE s = 'other' AND (i.id_doctor, i.anio, i.mes) = (k.id_doctor, k.anio, k.mes)) AS BIGINT) AS other_amount,
       (SELECT count(*) FROM done d WHERE (d.id_doctor, d.anio, d.mes) = (k.id_doctor, k.anio, k.mes)) AS completed_appointments
FROM k
