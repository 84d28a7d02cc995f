"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

Each ``<name>.sql`` beside this file computes the result of the job ``name``
over views named like the source tables. The SQL is written as the plain
relational definition (fan-out joins, correlated subqueries, windows over a
whole patient), not for speed: it is the yardstick the Spark plans are
compared against. A few results are compositions of other files and are
built below.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    if name in _COMPOSED:
        return _COMPOSED[name]()
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def _body(name: str) -> str:
    lines = (_HERE / f"{name}.sql").read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def _intake_rejection_summary() -> str:
    return f"""
WITH outcomes AS (
  SELECT 'pacientes' AS feed, coalesce(reject_reason, 'accepted') AS reason FROM ({_body("register_patients")})
  UNION ALL
  SELECT 'citas', coalesce(reject_reason, 'accepted') FROM ({_body("register_appointments")})),
c AS (SELECT feed, reason, count(*) AS entries FROM outcomes GROUP BY feed, reason)
SELECT feed, reason, entries, CAST(entries AS DOUBLE) / sum(entries) OVER (PARTITION BY feed) AS share FROM c
"""


def _append_appointments() -> str:
    return f"""
SELECT id_cita, fecha, motivo, estado, id_doctor, id_ficha_consulta FROM cita
UNION ALL
SELECT id_cita, fecha, motivo, estado, id_doctor, id_ficha_consulta FROM ({_body("register_appointments")})
WHERE reject_reason IS NULL
"""


def _upserted(target: str, incoming: str) -> str:
    """Facts after a refresh: four columns follow the incoming facts, the others stay as stored."""
    fixed = ("paciente_id", "doctor_id", "ficha_id", "fecha_id")
    fresh = ("tratamiento_id", "costo", "estado", "motivo")
    columns = [f"CASE WHEN w.cita_id IS NOT NULL THEN w.{c} ELSE l.{c} END AS {c}" for c in fixed]
    columns += [f"CASE WHEN l.cita_id IS NOT NULL THEN l.{c} ELSE w.{c} END AS {c}" for c in fresh]
    return f"""
SELECT coalesce(w.cita_id, l.cita_id) AS cita_id, {", ".join(columns)}, CAST(NULL AS INTEGER) AS duracion_min
FROM ({target}) w FULL OUTER JOIN (
  SELECT * FROM ({incoming})
  WHERE (paciente_id IS NULL OR paciente_id IN (SELECT paciente_id FROM ({_body("dim_patient")})))
    AND (doctor_id IS NULL OR doctor_id IN (SELECT doctor_id FROM ({_body("dim_doctor")})))) l ON l.cita_id = w.cita_id
"""


def _refresh_warehouse() -> str:
    return _upserted(_body("fact_initial"), _body("fact_refresh"))


_CITA = "id_cita, fecha, motivo, estado, id_doctor, id_ficha_consulta"


def _changed(cita: str) -> str:
    """The appointments of the relation ``cita`` with the change log merged in."""
    latest = f"SELECT {_CITA} FROM cambios_citas QUALIFY row_number() OVER (PARTITION BY id_cita ORDER BY seq DESC) = 1"
    return f"{latest} UNION ALL SELECT {_CITA} FROM {cita} WHERE id_cita NOT IN (SELECT id_cita FROM cambios_citas)"


def _refresh_after_source_changes() -> str:
    return _upserted(_refresh_warehouse(), f"WITH cita AS ({_changed('main.cita')}) SELECT * FROM ({_body('fact_refresh')})")


def _stream_appointment_totals() -> str:
    return f"""
WITH f AS (WITH cita AS ({_changed("main.cita")}) SELECT * FROM ({_body("fact_refresh")})),
d AS (SELECT *, CASE WHEN fecha_id BETWEEN 10000000 AND 99999999
                     THEN try_strptime(CAST(fecha_id AS VARCHAR), '%Y%m%d') END AS day FROM f)
SELECT CAST(year(day) AS INTEGER) AS anio, CAST(month(day) AS INTEGER) AS mes, doctor_id, estado,
       count(*) AS total_citas, CAST(sum(costo) AS BIGINT) AS costo
FROM d GROUP BY ALL
"""


def _repair_stale_facts() -> str:
    return f"""
WITH w AS ({_refresh_after_source_changes()}),
f AS (
  SELECT c.id_cita AS cita_id, r.id_paciente AS paciente_id, c.id_doctor AS doctor_id, c.fecha AS fecha_id, c.id_ficha_consulta
  FROM ({_changed("main.cita")}) c JOIN ficha_consulta r USING (id_ficha_consulta)
  WHERE (r.id_paciente IS NULL OR r.id_paciente IN (SELECT paciente_id FROM ({_body("dim_patient")})))
    AND (c.id_doctor IS NULL OR c.id_doctor IN (SELECT doctor_id FROM ({_body("dim_doctor")})))),
r AS (
  SELECT f.cita_id, f.paciente_id, f.doctor_id, f.fecha_id, CASE WHEN w.ficha_id IS NOT NULL THEN f.id_ficha_consulta END AS ficha_id,
         w.paciente_id AS paciente_id_antes, w.doctor_id AS doctor_id_antes, w.fecha_id AS fecha_id_antes, w.ficha_id AS ficha_id_antes
  FROM w JOIN f USING (cita_id))
SELECT * FROM r WHERE (paciente_id, doctor_id, fecha_id, ficha_id)
  IS DISTINCT FROM (paciente_id_antes, doctor_id_antes, fecha_id_antes, ficha_id_antes)
"""


def _load_visit_durations() -> str:
    return f"""
SELECT t.anio, t.nombre_mes, d.especialidad, f.estado, count(*) AS total_citas, count(a.duracion_min) AS con_duracion,
       avg(a.duracion_min) AS duracion_promedio_min
FROM ({_refresh_warehouse()}) f LEFT JOIN agenda_citas a ON a.id_cita = f.cita_id
JOIN ({_body("dim_date")}) t USING (fecha_id) JOIN ({_body("dim_doctor")}) d USING (doctor_id)
GROUP BY ALL
"""


def _nightly_clinic_update() -> str:
    registered = f"""
WITH rp AS MATERIALIZED (SELECT * FROM ({_body("register_patients")}) WHERE reject_reason IS NULL)
SELECT * FROM (
  WITH persona AS (SELECT * FROM main.persona UNION ALL
                   SELECT id_persona, nombre, apellido, CAST(strftime(fecha_nacimiento, '%Y%m%d') AS INTEGER), telefono FROM rp),
  paciente AS (SELECT * FROM main.paciente UNION ALL SELECT id_paciente, rut, direccion, NULL, id_persona FROM rp),
  ra AS MATERIALIZED (SELECT * FROM ({_body("register_appointments")}) WHERE reject_reason IS NULL)
  SELECT * FROM (
    WITH ficha_consulta AS (SELECT id_ficha_consulta, id_paciente FROM main.ficha_consulta
                            UNION ALL SELECT id_ficha_consulta, id_paciente FROM ra),
    booked AS (SELECT {_CITA} FROM main.cita UNION ALL SELECT {_CITA} FROM ra),
    cita AS ({_changed("booked")})"""
    return f"{registered}\n{_upserted('SELECT * FROM before', _body('fact_refresh'))}))".replace(
        "WITH rp AS", f"WITH before AS MATERIALIZED ({_refresh_warehouse()}), rp AS", 1)


def _match_mistyped_ruts() -> str:
    audit = _body("stored_rut_audit")
    feed = f"WITH paciente AS (SELECT DISTINCT seq AS id_paciente, rut FROM lote_pacientes) SELECT * FROM ({audit})"
    return _body("match_mistyped_ruts").replace("WITH t AS", f"WITH audit AS ({audit}), feed AS ({feed}), t AS", 1)


def _stream_daily_intake_counts() -> str:
    return f"""
WITH o AS ({_body("register_appointments")}),
d AS (SELECT seq, CAST(timezone('UTC', min(recibido)) AS DATE) AS recibido_dia FROM lote_citas GROUP BY seq)
SELECT d.recibido_dia, count(*) AS entries, count(*) FILTER (WHERE o.reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE o.reject_reason IS NOT NULL) AS rejected
FROM o JOIN d USING (seq) GROUP BY d.recibido_dia
"""


_COMPOSED = {
    "refresh_after_source_changes": _refresh_after_source_changes,
    "refresh_changed_facts": _refresh_after_source_changes,
    "stream_appointment_totals": _stream_appointment_totals,
    "repair_stale_facts": _repair_stale_facts,
    "load_visit_durations": _load_visit_durations,
    "nightly_clinic_update": _nightly_clinic_update,
    "match_mistyped_ruts": _match_mistyped_ruts,
    "stream_daily_intake_counts": _stream_daily_intake_counts,
    "stream_register_patients": lambda: reference_sql("register_patients"),
    "stream_register_appointments": lambda: reference_sql("register_appointments"),
    "stream_fact_refresh": lambda: reference_sql("fact_refresh"),
    "intake_rejection_summary": _intake_rejection_summary,
    "append_appointments": _append_appointments,
    "refresh_warehouse": _refresh_warehouse,
    "initial_warehouse_load": lambda: reference_sql("fact_initial"),
}


def reference_names() -> list[str]:
    """Every job that has reference SQL."""
    files = {p.stem for p in _HERE.glob("*.sql")}
    return sorted(files | set(_COMPOSED))
