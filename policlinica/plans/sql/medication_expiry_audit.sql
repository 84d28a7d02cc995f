-- Medication rows with missing, malformed or inconsistent manufacture and expiry dates.
WITH m AS (SELECT id_medicamento, fecha_elaboracion, fecha_caducidad, CASE WHEN fecha_elaboracion BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(fecha_elaboracion AS VARCHAR), '%Y%m%d') AS DATE) END AS made,
                  CASE WHEN fecha_caducidad BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(fecha_caducidad AS VARCHAR), '%Y%m%d') AS DATE) END AS exp FROM medicamentos)
SELECT id_medicamento, fecha_elaboracion, fecha_caducidad, problem FROM (
  SELECT *, CASE WHEN fecha_elaboracion IS NULL OR fecha_caducidad IS NULL THEN 'missing_date'
                 WHEN made IS NULL THEN 'bad_manufacture' WHEN exp IS NULL THEN 'bad_expiry'
                 WHEN exp < made THEN 'expiry_before_manufacture' END AS problem FROM m)
WHERE problem IS NOT NULL
