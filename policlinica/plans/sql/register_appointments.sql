-- Booking-feed outcomes: first failing check, stored values and new record IDs of accepted entries.
WITH e AS (SELECT * FROM lote_citas QUALIFY row_number() OVER (PARTITION BY seq ORDER BY recibido) = 1),
s AS (SELECT seq, regexp_replace(id_cita, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS c, regexp_replace(id_paciente, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS p,
             regexp_replace(id_doctor, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS d, regexp_replace(fecha, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS f,
             lower(regexp_replace(estado, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) AS st, regexp_replace(motivo, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS mot
      FROM e),
n AS (SELECT seq, CASE WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS ic,
             CASE WHEN regexp_full_match(p, '[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS ip,
             CASE WHEN regexp_full_match(d, '[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS idoc,
             CASE WHEN regexp_full_match(f, '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') AND substring(f, 1, 4) <> '0000'
     THEN CAST(try_strptime(substring(f, 1, 4) || lpad(regexp_extract(f, '^[0-9]{4}[-/]([0-9]{1,2})', 1), 2, '0')
                            || lpad(regexp_extract(f, '([0-9]{1,2})$', 1), 2, '0'), '%Y%m%d') AS DATE) END AS d0,
             CASE WHEN st IN ('atendida', 'pendiente', 'cancelada', 'no_asistio') THEN st END AS est, mot
      FROM s),
c AS (SELECT *, CASE WHEN year(d0) BETWEEN 1900 AND 2100 THEN CAST(year(d0) * 10000 + month(d0) * 100 + day(d0) AS INTEGER) END AS fid,
             coalesce(ic IN (SELECT id_cita FROM cita), false) AS stored,
             coalesce(ip IN (SELECT id_paciente FROM paciente), false) AS pat,
             coalesce(idoc IN (SELECT id_doctor FROM doctores), false) AS doc,
             coalesce(length(mot), 0) <= 250 AS len_ok
      FROM n),
k AS (SELECT *, ic IS NOT NULL AND NOT stored AND ip IS NOT NULL AND pat AND idoc IS NOT NULL AND doc AND fid IS NOT NULL
                AND est IS NOT NULL AND len_ok AS eligible FROM c),
cl AS (SELECT ic, min(seq) AS claim FROM k WHERE eligible GROUP BY ic),
r AS (SELECT k.*, CASE WHEN k.ic IS NULL THEN 'id_cita' WHEN stored OR coalesce(cl.claim < k.seq, false) THEN 'id_cita_taken'
                       WHEN ip IS NULL THEN 'id_paciente' WHEN NOT pat THEN 'paciente_unknown'
                       WHEN idoc IS NULL THEN 'id_doctor' WHEN NOT doc THEN 'doctor_unknown'
                       WHEN fid IS NULL THEN 'fecha' WHEN est IS NULL THEN 'estado' WHEN NOT len_ok THEN 'length' END AS reject_reason
      FROM k LEFT JOIN cl ON cl.ic = k.ic),
a AS (SELECT seq, row_number() OVER (ORDER BY seq) AS rk FROM r WHERE reject_reason IS NULL)
SELECT r.seq, r.reject_reason,
       CASE WHEN reject_reason IS NULL THEN r.ic END AS id_cita, CASE WHEN reject_reason IS NULL THEN ip END AS id_paciente,
       CASE WHEN reject_reason IS NULL THEN idoc END AS id_doctor, CASE WHEN reject_reason IS NULL THEN fid END AS fecha,
       CASE WHEN reject_reason IS NULL THEN est END AS estado, CASE WHEN reject_reason IS NULL THEN mot END AS motivo,
       (SELECT coalesce(max(id_ficha_consulta), 0) FROM ficha_consulta) + a.rk AS id_ficha_consulta
FROM r LEFT JOIN a USING (seq)
