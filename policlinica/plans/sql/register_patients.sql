-- Patient-feed outcomes: first failing check, stored values and new IDs of accepted entries.
WITH e AS (SELECT * FROM lote_pacientes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY recibido) = 1),
s AS (SELECT seq, upper(regexp_replace(rut, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) AS rn, regexp_replace(rut, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS rut_s,
             regexp_replace(nombre, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS nom, regexp_replace(apellido, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS ape, fecha_nacimiento AS fn,
             replace(replace(regexp_replace(telefono, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'), ' ', ''), '-', '') AS tel,
             regexp_replace(direccion, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS dir
      FROM e),
c AS (SELECT *, coalesce(regexp_full_match(rn, '[0-9]{7,8}-[0-9K]') AND substring('0K987654321', CAST((
        3 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 1, 1) AS INTEGER)
      + 2 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 2, 1) AS INTEGER)
      + 7 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 3, 1) AS INTEGER)
      + 6 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 4, 1) AS INTEGER)
      + 5 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 5, 1) AS INTEGER)
      + 4 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 6, 1) AS INTEGER)
      + 3 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 7, 1) AS INTEGER)
      + 2 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 8, 1) AS INTEGER)) % 11 + 1 AS INTEGER), 1)
      = split_part(rn, '-', 2), false) AS rut_ok,
             coalesce(regexp_full_match(nom, '\p{L}+'), false) AS nom_ok,
             coalesce(regexp_full_match(ape, '\p{L}+'), false) AS ape_ok,
             CASE WHEN regexp_full_match(fn, '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') AND substring(fn, 1, 4) <> '0000'
     THEN CAST(try_strptime(substring(fn, 1, 4) || lpad(regexp_extract(fn, '^[0-9]{4}[-/]([0-9]{1,2})', 1), 2, '0')
                            || lpad(regexp_extract(fn, '([0-9]{1,2})$', 1), 2, '0'), '%Y%m%d') AS DATE) END AS bd,
             coalesce(regexp_full_match(tel, '(\+56)?9[0-9]{8,}'), false) AS tel_ok,
             coalesce(length(rut_s), 0) <= 12 AND coalesce(length(nom), 0) <= 50 AND coalesce(length(ape), 0) <= 50
               AND coalesce(length(tel), 0) <= 20 AND coalesce(length(dir), 0) <= 100 AS len_ok,
             coalesce(rn IN (SELECT upper(regexp_replace(rut, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) FROM paciente WHERE rut IS NOT NULL), false) AS stored
      FROM s),
k AS (SELECT *, rut_ok AND NOT stored AND nom_ok AND ape_ok AND bd IS NOT NULL AND tel_ok AND len_ok AS eligible FROM c),
cl AS (SELECT rn, min(seq) AS claim FROM k WHERE eligible GROUP BY rn),
r AS (SELECT k.*, CASE WHEN NOT rut_ok THEN 'rut' WHEN stored OR coalesce(cl.claim < k.seq, false) THEN 'rut_taken'
                       WHEN NOT nom_ok THEN 'nombre' WHEN NOT ape_ok THEN 'apellido' WHEN bd IS NULL THEN 'fecha_nacimiento'
                       WHEN NOT tel_ok THEN 'telefono' WHEN NOT len_ok THEN 'length' END AS reject_reason
      FROM k LEFT JOIN cl ON cl.rn = k.rn),
a AS (SELECT seq, row_number() OVER (ORDER BY seq) AS rk FROM r WHERE reject_reason IS NULL)
SELECT r.seq, r.reject_reason,
       (SELECT coalesce(max(id_persona), 0) FROM persona) + a.rk AS id_persona,
       (SELECT coalesce(max(id_paciente), 0) FROM paciente) + a.rk AS id_paciente,
       CASE WHEN reject_reason IS NULL THEN rut_s END AS rut, CASE WHEN reject_reason IS NULL THEN nom END AS nombre,
       CASE WHEN reject_reason IS NULL THEN ape END AS apellido, CASE WHEN reject_reason IS NULL THEN bd END AS fecha_nacimiento,
       CASE WHEN reject_reason IS NULL THEN tel END AS telefono, CASE WHEN reject_reason IS NULL THEN dir END AS direccion
FROM r LEFT JOIN a USING (seq)
