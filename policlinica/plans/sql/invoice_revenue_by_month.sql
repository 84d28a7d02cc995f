-- Billed amounts per issue month and normalized invoice status.
WITH f AS (
  SELECT try_strptime(CAST(fecha_emision AS VARCHAR), '%Y%m%d') AS dt, monto,
         lower(regexp_replace(estado, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) AS estado_norm
  FROM facturas WHERE fecha_emision BETWEEN 10000000 AND 99999999)
SELECT CAST(year(dt) AS INTEGER) AS anio, CAST(month(dt) AS INTEGER) AS mes, estado_norm, count(*) AS invoices,
       CAST(sum(monto) AS BIGINT) AS monto_total
FROM f WHERE dt IS NOT NULL GROUP BY year(dt), month(dt), estado_norm
