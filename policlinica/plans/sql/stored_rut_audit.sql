-- Stored RUTs classified against the intake rule, with a clean form where recoverable.
WITH v AS (SELECT id_paciente, rut, upper(regexp_replace(rut, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) AS v FROM paciente),
u AS (SELECT *, replace(v, '.', '') AS nd FROM v),
s AS (SELECT *, CASE WHEN v IS NULL OR v = '' THEN 'missing' WHEN coalesce(regexp_full_match(v, '[0-9]{7,8}-[0-9K]') AND substring('0K987654321', CAST((
        3 * TRY_CAST(substring(lpad(split_part(v, '-', 1), 8, '0'), 1, 1) AS INTEGER)
      + 2 * TRY_CAST(substring(lpad(split_part(v, '-', 1), 8, '0'), 2, 1) AS INTEGER)
      + 7 * TRY_CAST(substring(lpad(split_part(v, '-', 1), 8, '0'), 3, 1) AS INTEGER)
      + 6 * TRY_CAST(substring(lpad(split_part(v, '-', 1), 8, '0'), 4, 1) AS INTEGER)
      + 5 * TRY_CAST(substring(lpad(split_part(v, '-', 1), 8, '0'), 5, 1) AS INTEGER)
      + 4 * TRY_CAST(substring(lpad(split_part(v, '-', 1), 8, '0'), 6, 1) AS INTEGER)
      + 3 * TRY_CAST(substring(lpad(split_part(v, '-', 1), 8, '0'), 7, 1) AS INTEGER)
      + 2 * TRY_CAST(substring(lpad(split_part(v, '-', 1), 8, '0'), 8, 1) AS INTEGER)) % 11 + 1 AS INTEGER), 1)
      = split_part(v, '-', 2), false) THEN 'valid' WHEN coalesce(regexp_full_match(nd, '[0-9]{7,8}-[0-9K]') AND substring('0K987654321', CAST((
        3 * TRY_CAST(substring(lpad(split_part(nd, '-', 1), 8, '0'), 1, 1) AS INTEGER)
      + 2 * TRY_CAST(substring(lpad(split_part(nd, '-', 1), 8, '0'), 2, 1) AS INTEGER)
      + 7 * TRY_CAST(substring(lpad(split_part(nd, '-', 1), 8, '0'), 3, 1) AS INTEGER)
      + 6 * TRY_CAST(substring(lpad(split_part(nd, '-', 1), 8, '0'), 4, 1) AS INTEGER)
      + 5 * TRY_CAST(substring(lpad(split_part(nd, '-', 1), 8, '0'), 5, 1) AS INTEGER)
      + 4 * TRY_CAST(substring(lpad(split_part(nd, '-', 1), 8, '0'), 6, 1) AS INTEGER)
      + 3 * TRY_CAST(substring(lpad(split_part(nd, '-', 1), 8, '0'), 7, 1) AS INTEGER)
      + 2 * TRY_CAST(substring(lpad(split_part(nd, '-', 1), 8, '0'), 8, 1) AS INTEGER)) % 11 + 1 AS INTEGER), 1)
      = split_part(nd, '-', 2), false) THEN 'dotted'
                     WHEN regexp_full_match(nd, '[0-9]{7,8}-[0-9K]') THEN 'bad_check_digit'
                     WHEN regexp_full_match(v, '[0-9]{7,8}') THEN 'no_check_digit' ELSE 'bad_shape' END AS status FROM u)
SELECT id_paciente, rut, status, CASE WHEN status IN ('valid', 'dotted') THEN nd END AS rut_clean FROM s
