"""Intake of typed patient registrations and appointment bookings.

A feed arrives as raw strings, one entry per ``seq`` (redelivered copies share
their ``seq`` and count once). Every entry is validated in one pass; a
rejected entry names its first failing check, and an accepted one carries the
values to store. Accepted entries get consecutive new IDs in ``seq`` order,
starting one above the current maximum of each table, and both tables of a
registration (persona and paciente; ficha_consulta and cita) are written from
the same accepted rows, so no parent is left without its child.

A key (RUT, appointment ID) is taken when it is already stored, or when an
entry with a smaller ``seq`` that passes every other check claims it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policlinica.functions.dates import ymd_key
from policlinica.functions.text import strip
from policlinica.functions import validators as V
from policlinica.operators.cache import persist
from policlinica.operators.keys import assign_keys, max_key
from policlinica.operators.keysets import key_sets, with_membership
from policlinica.operators.merge import append_rows, ensure_insertable
from policlinica.sources import store
from policlinica.sources.tables import Source

# Declared column sizes the accepted values must fit.
PATIENT_MAX_LENGTHS = {"rut": 12, "nombre": 50, "apellido": 50, "telefono": 20, "direccion": 100}
APPOINTMENT_MAX_LENGTHS = {"motivo": 250}


def distinct_entries(feed: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies are identical, so any one stands for all."""
    return feed.dropDuplicates(["seq"])


# --------------------------------------------------------------------------- single-field checks


def validate_rut(feed: DataFrame) -> DataFrame:
    """``seq, rut, rut_norm, reject_reason`` for every feed row (copies kept)."""
    norm = V.rut_value("rut")
    return feed.select("seq", "rut", norm.alias("rut_norm"),
                       F.when(norm.isNull(), F.lit("rut")).alias("reject_reason"))


def validate_names(feed: DataFrame) -> DataFrame:
    """``seq, nombre_norm, apellido_norm, reject_reason`` for every feed row."""
    nombre, apellido = V.name_value("nombre"), V.name_value("apellido")
    return feed.select(
        "seq", nombre.alias("nombre_norm"), apellido.alias("apellido_norm"),
        V.first_failure([("nombre", nombre.isNotNull()), ("apellido", apellido.isNotNull())]).alias(
            "reject_reason"),
    )


def validate_birth_date(feed: DataFrame) -> DataFrame:
    """``seq, fecha_nacimiento, birth_date, reject_reason`` for every feed row."""
    d = V.birth_date_value("fecha_nacimiento")
    return feed.select("seq", "fecha_nacimiento", d.alias("birth_date"),
                       F.when(d.isNull(), F.lit("fecha_nacimiento")).alias("reject_reason"))


def validate_phone(feed: DataFrame) -> DataFrame:
    """``seq, telefono, telefono_norm, reject_reason`` for every feed row."""
    p = V.phone_value("telefono")
    return feed.select("seq", "telefono", p.alias("telefono_norm"),
                       F.when(p.isNull(), F.lit("telefono")).alias("reject_reason"))


def validate_appointment_date(feed: DataFrame) -> DataFrame:
    """``seq, fecha, fecha_id, fecha_label, reject_reason`` for every booking row."""
    key = V.appointment_day_key("fecha")
    return feed.select("seq", "fecha", key.alias("fecha_id"), V.appointment_day_label("fecha").alias("fecha_label"),
                       F.when(key.isNull(), F.lit("fecha")).alias("reject_reason"))


def validate_ids(feed: DataFrame) -> DataFrame:
    """``seq, id_cita_num, id_paciente_num, id_doctor_num, reject_reason`` for every booking row."""
    cols = ["id_cita", "id_paciente", "id_doctor"]
    nums = {c: V.id_value(c) for c in cols}
    return feed.select(
        "seq", *[nums[c].alias(f"{c}_num") for c in cols],
        V.first_failure([(c, nums[c].isNotNull()) for c in cols]).alias("reject_reason"),
    )


def validate_status(feed: DataFrame) -> DataFrame:
    """``seq, estado, estado_norm, reject_reason`` for every booking row."""
    s = V.status_value("estado")
    return feed.select("seq", "estado", s.alias("estado_norm"),
                       F.when(s.isNull(), F.lit("estado")).alias("reject_reason"))


# --------------------------------------------------------------------------- key checks


def _stored_hits(stored_keys: DataFrame, entry_keys: DataFrame, key: str) -> DataFrame:
    """Distinct entry keys that are also stored, with a ``_stored`` flag.

    The stored table is semi-joined against the (usually much smaller) set of
    keys typed in the feed.
    """
    typed = entry_keys.select(key).where(F.col(key).isNotNull()).distinct()
    return (
        stored_keys.select(key).where(F.col(key).isNotNull()).join(typed, key, "left_semi")
        .distinct()
        .withColumn("_stored", F.lit(True))
    )


def _first_claims(entries: DataFrame, key: str, eligible: str) -> DataFrame:
    """Smallest ``seq`` per key among eligible entries: the entry that claims the key.

    A group-by minimum, so a key typed by a large share of the feed is
    pre-aggregated on the map side rather than sorted in one task.
    """
    return (
        entries.where(F.col(eligible)).groupBy(key).agg(F.min("seq").alias("_claim_seq"))
    )


def check_rut_unique(src: Source) -> DataFrame:
    """Valid-RUT entries flagged 'stored', 'earlier' (an earlier valid entry typed it) or NULL."""
    entries = distinct_entries(src.lote_pacientes).select("seq", V.rut_value("rut").alias("rut_norm"))
    entries = entries.where(F.col("rut_norm").isNotNull()).withColumn("_ok", F.lit(True))
    stored = src.paciente.select(F.upper(strip("rut")).alias("rut_norm"))
    hits = _stored_hits(stored, entries, "rut_norm")
    claims = _first_claims(entries, "rut_norm", "_ok")
    return (
        entries.join(hits, "rut_norm", "left")
        .join(claims, "rut_norm", "left")
        .select(
            "seq", "rut_norm",
            F.when(F.col("_stored"), F.lit("stored"))
            .when(F.col("_claim_seq") < F.col("seq"), F.lit("earlier")).alias("taken"),
        )
    )


def check_references_exist(src: Source) -> DataFrame:
    """Bookings whose typed patient and doctor numbers are valid, flagged when either names nobody."""
    entries = distinct_entries(src.lote_citas).select(
        "seq", V.id_value("id_paciente").alias("id_paciente"), V.id_value("id_doctor").alias("id_doctor")
    ).where(F.col("id_paciente").isNotNull() & F.col("id_doctor").isNotNull())
    pats = _stored_hits(src.paciente.select("id_paciente"), entries, "id_paciente").withColumnRenamed(
        "_stored", "_pat")
    docs = _stored_hits(src.doctores.select("id_doctor"), entries, "id_doctor").withColumnRenamed(
        "_stored", "_doc")
    return (
        entries.join(pats, "id_paciente", "left").join(docs, "id_doctor", "left")
        .select(
            "seq", "id_paciente", "id_doctor",
            V.first_failure([("paciente_unknown", F.col("_pat")), ("doctor_unknown", F.col("_doc"))]).alias(
                "reject_reason"),
        )
    )


def assign_person_ids(src: Source) -> DataFrame:
    """Every distinct patient-feed entry numbered above the current maximum person ID, by ``seq``."""
    entries = distinct_entries(src.lote_pacientes).select("seq")
    return assign_keys(entries, "seq", max_key(src.persona, "id_persona"), "id_persona")


# --------------------------------------------------------------------------- registrations


def _length_ok(values: dict[str, str], limits: dict[str, int]) -> F.Column:
    ok = F.lit(True)
    for name, limit in limits.items():
        ok = ok & F.coalesce(F.length(F.col(values[name])) <= limit, F.lit(True))
    return ok


def register_patients(src: Source) -> DataFrame:
    """Validate the patient feed and number accepted entries; one outcome row per ``seq``.

    Checks, in order: 'rut', 'rut_taken', 'nombre', 'apellido',
    'fecha_nacimiento', 'telefono', 'length'. Accepted rows carry the stored
    values (RUT stripped with its case, names stripped, birth date as a date,
    phone without spaces or hyphens, address stripped) and new ``id_persona``
    and ``id_paciente`` values; rejected rows carry only their reason.
    """
    entries = persist(distinct_entries(src.lote_pacientes).select(
        "seq",
        V.rut_value("rut").alias("_rut_norm"),
        strip("rut").alias("_rut"),
        V.name_value("nombre").alias("_nombre"),
        V.name_value("apellido").alias("_apellido"),
        V.birth_date_value("fecha_nacimiento").alias("_nacimiento"),
        V.phone_value("telefono").alias("_telefono"),
        strip("direccion").alias("_direccion"),
    ))
    stored = src.paciente.select(F.upper(strip("rut")).alias("_rut_norm"))
    entries = entries.join(_stored_hits(stored, entries, "_rut_norm"), "_rut_norm", "left")
    lengths = _length_ok(
        {"rut": "_rut", "nombre": "_nombre", "apellido": "_apellido", "telefono": "_telefono",
         "direccion": "_direccion"},
        PATIENT_MAX_LENGTHS,
    )
    others = [
        ("nombre", F.col("_nombre").isNotNull()),
        ("apellido", F.col("_apellido").isNotNull()),
        ("fecha_nacimiento", F.col("_nacimiento").isNotNull()),
        ("telefono", F.col("_telefono").isNotNull()),
        ("length", lengths),
    ]
    entries = entries.withColumn(
        "_eligible",
        F.col("_rut_norm").isNotNull() & F.col("_stored").isNull() & V.first_failure(others).isNull(),
    )
    claims = _first_claims(entries, "_rut_norm", "_eligible")
    checked = persist(entries.join(claims, "_rut_norm", "left").withColumn(
        "reject_reason",
        V.first_failure([
            ("rut", F.col("_rut_norm").isNotNull()),
            ("rut_taken", F.col("_stored").isNull() & ~F.coalesce(F.col("_claim_seq") < F.col("seq"), F.lit(False))),
            *others,
        ]),
    ))
    accepted = checked.where(F.col("reject_reason").isNull())
    numbered = assign_keys(accepted, "seq", 0, "_rank")
    base_persona = max_key(src.persona, "id_persona")
    base_paciente = max_key(src.paciente, "id_paciente")
    acc = F.col("reject_reason").isNull()
    return numbered.unionByName(checked.where(~acc), allowMissingColumns=True).select(
        "seq", "reject_reason",
        (F.col("_rank") + base_persona).cast("long").alias("id_persona"),
        (F.col("_rank") + base_paciente).cast("long").alias("id_paciente"),
        F.when(acc, F.col("_rut")).alias("rut"),
        F.when(acc, F.col("_nombre")).alias("nombre"),
        F.when(acc, F.col("_apellido")).alias("apellido"),
        F.when(acc, F.col("_nacimiento")).alias("fecha_nacimiento"),
        F.when(acc, F.col("_telefono")).alias("telefono"),
        F.when(acc, F.col("_direccion")).alias("direccion"),
    )


def register_appointments(src: Source) -> DataFrame:
    """Validate the booking feed and number accepted entries' records; one outcome row per ``seq``.

    Checks, in order: 'id_cita', 'id_cita_taken', 'id_paciente',
    'paciente_unknown', 'id_doctor', 'doctor_unknown', 'fecha', 'estado',
    'length'. Accepted rows carry numbers, the ``yyyyMMdd`` day key, the
    lower-cased status, the stripped reason and a new ``id_ficha_consulta``.
    """
    entries = persist(distinct_entries(src.lote_citas).select(
        "seq",
        V.id_value("id_cita").alias("_id_cita"),
        V.id_value("id_paciente").alias("_id_paciente"),
        V.id_value("id_doctor").alias("_id_doctor"),
        V.appointment_day_key("fecha").alias("_fecha"),
        V.status_value("estado").alias("_estado"),
        strip("motivo").alias("_motivo"),
    ))
    known = key_sets({"cita": (src.cita, "id_cita"), "paciente": (src.paciente, "id_paciente"),
                      "doctores": (src.doctores, "id_doctor")})
    for key, table, flag in [("_id_cita", "cita", "_stored"), ("_id_paciente", "paciente", "_pat"),
                             ("_id_doctor", "doctores", "_doc")]:
        entries = with_membership(entries, key, known[table], flag)
    others = [
        ("id_paciente", F.col("_id_paciente").isNotNull()),
        ("paciente_unknown", F.col("_pat")),
        ("id_doctor", F.col("_id_doctor").isNotNull()),
        ("doctor_unknown", F.col("_doc")),
        ("fecha", F.col("_fecha").isNotNull()),
        ("estado", F.col("_estado").isNotNull()),
        ("length", _length_ok({"motivo": "_motivo"}, APPOINTMENT_MAX_LENGTHS)),
    ]
    entries = entries.withColumn(
        "_eligible",
        F.col("_id_cita").isNotNull() & F.col("_stored").isNull() & V.first_failure(others).isNull(),
    )
    claims = _first_claims(entries, "_id_cita", "_eligible")
    checked = persist(entries.join(claims, "_id_cita", "left").withColumn(
        "reject_reason",
        V.first_failure([
            ("id_cita", F.col("_id_cita").isNotNull()),
            ("id_cita_taken",
             F.col("_stored").isNull() & ~F.coalesce(F.col("_claim_seq") < F.col("seq"), F.lit(False))),
            *others,
        ]),
    ))
    acc = F.col("reject_reason").isNull()
    accepted = assign_keys(checked.where(acc), "seq", max_key(src.ficha_consulta, "id_ficha_consulta"), "id_ficha_consulta")
    return accepted.unionByName(checked.where(~acc), allowMissingColumns=True).select(
        "seq", "reject_reason",
        F.when(acc, F.col("_id_cita")).alias("id_cita"),
        F.when(acc, F.col("_id_paciente")).alias("id_paciente"),
        F.when(acc, F.col("_id_doctor")).alias("id_doctor"),
        F.when(acc, F.col("_fecha")).cast("int").alias("fecha"),
        F.when(acc, F.col("_estado")).alias("estado"),
        F.when(acc, F.col("_motivo")).alias("motivo"),
        F.col("id_ficha_consulta").cast("long"),
    )


# --------------------------------------------------------------------------- new rows and writes


def new_persona_rows(outcomes: DataFrame) -> DataFrame:
    """persona rows of accepted registrations (birth date stored as ``yyyyMMdd``)."""
    return outcomes.where(F.col("reject_reason").isNull()).select(
        "id_persona", "nombre", "apellido", ymd_key("fecha_nacimiento").alias("fecha_nacimiento"), "telefono"
    )


def new_paciente_rows(outcomes: DataFrame) -> DataFrame:
    """paciente rows of accepted registrations, pointing at their persona, ``id_cita`` NULL."""
    return outcomes.where(F.col("reject_reason").isNull()).select(
        "id_paciente", "rut", "direccion", F.lit(None).cast("long").alias("id_cita"), "id_persona"
    )


def new_ficha_rows(outcomes: DataFrame) -> DataFrame:
    """ficha_consulta rows of accepted bookings: a new record holding only the patient."""
    return outcomes.where(F.col("reject_reason").isNull()).select(
        "id_ficha_consulta",
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("nombre", "string"), ("apellido", "string"), ("medicamento", "string"),
           ("fecha_nacimiento", "int"), ("telefono", "int")]],
        "id_paciente",
    )


def new_cita_rows(outcomes: DataFrame) -> DataFrame:
    """cita rows of accepted bookings, pointing at their new records."""
    return outcomes.where(F.col("reject_reason").isNull()).select(
        "id_cita", "fecha", "motivo", "estado", "id_doctor", "id_ficha_consulta"
    )


def write_patient_registration(src: Source, outcomes: DataFrame, root: str) -> str:
    """Write accepted persona and paciente rows and the rejections as one committed version.

    Both tables come from the same accepted rows; a key collision with the
    stored tables fails the job before anything is written.
    """
    outcomes = persist(outcomes)
    persona, paciente = new_persona_rows(outcomes), new_paciente_rows(outcomes)
    ensure_insertable(src.persona, persona, "id_persona")
    ensure_insertable(src.paciente, paciente, "id_paciente")
    return store.write_version(src.spark, root, {
        "persona": persona, "paciente": paciente,
        "rejected": outcomes.where(F.col("reject_reason").isNotNull()).select("seq", "reject_reason"),
    })


def write_appointment_booking(src: Source, outcomes: DataFrame, root: str) -> str:
    """Write accepted ficha_consulta and cita rows and the rejections as one committed version."""
    outcomes = persist(outcomes)
    ficha, cita = new_ficha_rows(outcomes), new_cita_rows(outcomes)
    ensure_insertable(src.ficha_consulta, ficha, "id_ficha_consulta")
    ensure_insertable(src.cita, cita, "id_cita")
    return store.write_version(src.spark, root, {
        "ficha_consulta": ficha, "cita": cita,
        "rejected": outcomes.where(F.col("reject_reason").isNotNull()).select("seq", "reject_reason"),
    })


def append_appointments(src: Source, root: str) -> DataFrame:
    """The appointment table plus accepted bookings, written as a new version under ``root``.

    A plain insert: any appended ``id_cita`` already stored, or repeated among
    the new rows, fails the job before anything is written.
    """
    outcomes = register_appointments(src)
    appended = append_rows(src.cita, new_cita_rows(outcomes), "id_cita")
    store.write_version(src.spark, root, {"cita": appended})
    return store.read_current(src.spark, root, "cita", src.cita.schema)


def intake_rejection_summary(src: Source) -> DataFrame:
    """Entries per feed and outcome ('accepted' or the reject reason), with their share of the feed."""
    def summarize(outcomes: DataFrame, feed: str) -> DataFrame:
        return outcomes.select(F.lit(feed).alias("feed"),
                               F.coalesce("reject_reason", F.lit("accepted")).alias("reason"))

    both = summarize(register_patients(src), "pacientes").unionByName(
        summarize(register_appointments(src), "citas"))
    counts = both.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("entries"))
    totals = counts.groupBy("feed").agg(F.sum("entries").alias("_total"))
    return counts.join(F.broadcast(totals), "feed").select(
        "feed", "reason", "entries", (F.col("entries") / F.col("_total")).cast("double").alias("share")
    )
