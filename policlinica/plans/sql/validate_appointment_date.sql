-- Typed appointment dates, stripped, years 1900-2100, as a day key and a label.
WITH t AS (SELECT seq, fecha, regexp_replace(fecha, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS f FROM lote_citas),
s AS (SELECT seq, fecha, CASE WHEN regexp_full_match(f, '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') AND substring(f, 1, 4) <> '0000'
     THEN CAST(try_strptime(substring(f, 1, 4) || lpad(regexp_extract(f, '^[0-9]{4}[-/]([0-9]{1,2})', 1), 2, '0')
                            || lpad(regexp_extract(f, '([0-9]{1,2})$', 1), 2, '0'), '%Y%m%d') AS DATE) END AS d0 FROM t),
v AS (SELECT seq, fecha, CASE WHEN year(d0) BETWEEN 1900 AND 2100 THEN d0 END AS d FROM s)
SELECT seq, fecha, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS fecha_id,
       strftime(d, '%d/%m/%Y') AS fecha_label, CASE WHEN d IS NULL THEN 'fecha' END AS reject_reason
FROM v
