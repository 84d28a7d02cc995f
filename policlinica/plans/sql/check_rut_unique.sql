-- Valid-RUT feed entries whose RUT is already stored or typed by an earlier valid entry.
WITH e AS (SELECT DISTINCT seq, upper(regexp_replace(rut, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) AS rn FROM lote_pacientes),
v AS (SELECT seq, rn FROM e WHERE coalesce(regexp_full_match(rn, '[0-9]{7,8}-[0-9K]') AND substring('0K987654321', CAST((
        3 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 1, 1) AS INTEGER)
      + 2 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 2, 1) AS INTEGER)
      + 7 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 3, 1) AS INTEGER)
      + 6 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 4, 1) AS INTEGER)
      + 5 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 5, 1) AS INTEGER)
      + 4 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 6, 1) AS INTEGER)
      + 3 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 7, 1) AS INTEGER)
      + 2 * TRY_CAST(substring(lpad(split_part(rn, '-', 1), 8, '0'), 8, 1) AS INTEGER)) % 11 + 1 AS INTEGER), 1)
      = split_part(rn, '-', 2), false))
SELECT seq, rn AS rut_norm,
       CASE WHEN rn IN (SELECT upper(regexp_replace(rut, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) FROM paciente WHERE rut IS NOT NULL) THEN 'stored'
            WHEN EXISTS (SELECT 1 FROM v w WHERE w.rn = v.rn AND w.seq < v.seq) THEN 'earlier' END AS taken
FROM v
