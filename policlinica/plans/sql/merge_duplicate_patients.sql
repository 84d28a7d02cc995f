-- One row per patient left after patients with equal RUT bodies are merged into the smallest ID.
WITH v AS (
  SELECT *, split_part(replace(regexp_replace(rut, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'), '.', ''), '-', 1) AS b
  FROM paciente),
k AS (
  SELECT *, min(id_paciente) OVER (PARTITION BY body) AS kept
  FROM (SELECT *, CASE WHEN regexp_full_match(b, '[0-9]{7,8}') THEN regexp_replace(b, '^0+', '')
                       ELSE 'alone ' || id_paciente END AS body FROM v))
SELECT kept AS id_paciente, (SELECT p.rut FROM paciente p WHERE p.id_paciente = kept) AS rut,
       arg_min(direccion, id_paciente) FILTER (WHERE direccion IS NOT NULL) AS direccion,
       arg_min(id_cita, id_paciente) FILTER (WHERE id_cita IS NOT NULL) AS id_cita,
       arg_min(id_persona, id_paciente) FILTER (WHERE id_persona IS NOT NULL) AS id_persona,
       count(*) - 1 AS merged,
       CAST(sum((SELECT count(*) FROM ficha_consulta f WHERE f.id_paciente = k.id_paciente)) AS BIGINT) AS records
FROM k GROUP BY kept
