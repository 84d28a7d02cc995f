-- Mistyped RUTs and the registered ones that are one character or one swap away.
WITH t AS (
  SELECT source, source_id, replace(upper(regexp_replace(rut, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')), '.', '') AS typed
  FROM (SELECT 'paciente' AS source, id_paciente AS source_id, rut, status FROM audit
        UNION ALL SELECT 'lote_pacientes', id_paciente, rut, status FROM feed)
  WHERE status NOT IN ('missing', 'valid', 'dotted'))
SELECT source, source_id, typed, id_paciente, rut_clean FROM t JOIN audit a ON a.rut_clean IS NOT NULL
WHERE typed <> '' AND damerau_levenshtein(typed, rut_clean) = 1
