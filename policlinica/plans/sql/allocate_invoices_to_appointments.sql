-- Each completed appointment's share of what its doctor invoiced that month.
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
t AS (SELECT id_doctor, anio, mes, sum(monto) AS total FROM inv
      WHERE monto IS NOT NULL AND coalesce(estado, '') <> 'anulada' GROUP BY ALL),
r AS (SELECT d.*, coalesce(t.total, 0) AS total, count(*) OVER w AS n, row_number() OVER (w ORDER BY id_cita) AS place
      FROM done d LEFT JOIN t USING (id_doctor, anio, mes) WINDOW w AS (PARTITION BY d.id_doctor, d.anio, d.mes))
SELECT id_cita, id_doctor, CAST(anio AS INTEGER) AS anio, CAST(mes AS INTEGER) AS mes,
       CAST((total - ((total % n) + n) % n) // n + CASE WHEN place <= ((total % n) + n) % n THEN 1 ELSE 0 END AS BIGINT) AS ingreso
FROM r
