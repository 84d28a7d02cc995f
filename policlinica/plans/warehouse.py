"""Star-schema loads: dimensions, the appointment fact, first load and refresh.

The warehouse has one fact (``hechos_citas``, one row per appointment) and four
dimensions keyed by the source keys. Two fact loads exist and deliberately
give different answers:

* ``fact_initial`` - the first load: only appointments whose consultation
  record names a known patient, appointment 0 skipped, and the doctor's
  invoice total multiplied by the doctor's number of treatments.
* ``fact_refresh`` - the load run after every intake session: every
  appointment with a consultation record, costed at the doctor's invoice
  total, with the doctor's largest treatment ID.

Invoices link only to doctors, never to appointments, so ``costo`` repeats
the doctor's whole invoice total on each of the doctor's appointments: it is
not the price of a visit, and sums of it are not billed revenue.

Both loads aggregate invoices and treatments once per doctor before joining
(one row per doctor), instead of fanning every appointment out over all of
its doctor's invoices and treatments and grouping afterwards.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from policlinica.functions import english_month_name, normalize_status, ymd_to_date
from policlinica.operators.cache import stored
from policlinica.operators.keysets import key_sets, repeated_buckets, with_difference, with_membership
from policlinica.operators.merge import (
    KeyCollisionError,
    insert_missing,
    latest_per_key,
    merge_changes,
    update_matched,
    upsert,
)
from policlinica.schemas import (
    DIM_DOCTOR,
    DIM_PACIENTE,
    DIM_TIEMPO,
    DIM_TRATAMIENTO,
    FACT_COLUMNS,
    HECHOS_CITAS,
)
from policlinica.sources import store
from policlinica.sources.tables import Source

# Columns of the fact that a refresh overwrites; the rest keep their first-load values.
FACT_UPDATE_COLUMNS = ("costo", "estado", "tratamiento_id", "motivo")
DIMENSION_KEYS = {
    "dim_paciente": "paciente_id",
    "dim_doctor": "doctor_id",
    "dim_tratamiento": "tratamiento_id",
    "dim_tiempo": "fecha_id",
}


def _by_year(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("anio", IntegerType())])


# Versions that rewrite only some years of the fact hold them under this name.
YEARS = "hechos_citas.years"
WAREHOUSE_KEYS = {**DIMENSION_KEYS, "hechos_citas": "cita_id"}
WAREHOUSE_SCHEMAS = {
    "dim_paciente": DIM_PACIENTE, "dim_doctor": DIM_DOCTOR, "dim_tratamiento": DIM_TRATAMIENTO, "dim_tiempo": DIM_TIEMPO,
    "hechos_citas": _by_year(HECHOS_CITAS),
}


# --------------------------------------------------------------------------- dimensions


def dim_patient(src: Source) -> DataFrame:
    """Patient dimension: each patient joined to its person record (unmatched patients drop out)."""
    persona = src.persona.select("id_persona", "nombre", "apellido", "fecha_nacimiento", "telefono")
    return (
        src.paciente.join(persona, "id_persona", "inner")
        .select(
            F.col("id_paciente").alias("paciente_id"),
            "rut",
            "nombre",
            "apellido",
            "direccion",
            ymd_to_date("fecha_nacimiento").alias("fecha_nacimiento"),
            "telefono",
        )
    )


def dim_doctor(src: Source) -> DataFrame:
    """Doctor dimension: each doctor joined to its person record, titles kept."""
    persona = src.persona.select("id_persona", "nombre", "apellido")
    return (
        src.doctores.join(persona, "id_persona", "inner")
        .select(F.col("id_doctor").alias("doctor_id"), "nombre", "apellido", "especialidad")
    )


def dim_treatment(src: Source) -> DataFrame:
    """Treatment dimension: the treatment table without its doctor."""
    return src.tratamientos.select(
        F.col("id_tratamientos").alias("tratamiento_id"), "descripcion", "medicamentos_recetados"
    )


def date_rows(day_keys: DataFrame, key: str = "fecha_id") -> DataFrame:
    """Date-dimension rows for distinct non-NULL ``yyyyMMdd`` keys.

    Keys are de-duplicated before the date is parsed, so each distinct day is
    parsed once. Keys that are not real dates keep their row with NULL attributes.
    """
    days = day_keys.select(F.col(key).alias("fecha_id")).where(F.col("fecha_id").isNotNull()).distinct()
    d = ymd_to_date("fecha_id")
    return days.select(
        "fecha_id",
        d.alias("fecha"),
        F.year(d).alias("anio"),
        F.month(d).alias("mes"),
        F.dayofmonth(d).alias("dia"),
        F.quarter(d).alias("trimestre"),
        english_month_name(d).alias("nombre_mes"),
    )


def dim_date(src: Source) -> DataFrame:
    """Date dimension: one row per distinct appointment day key, not a dense calendar."""
    return date_rows(src.cita.select(F.col("fecha").alias("fecha_id")))


def missing_date_keys(src: Source, dim: DataFrame | None = None) -> DataFrame:
    """Distinct appointment day keys absent from a date dimension (default: an empty one).

    A NULL day counts as missing and appears once.
    """
    keys = src.cita.select(F.col("fecha").alias("fecha_id")).distinct()
    if dim is None:
        return keys
    known = dim.select("fecha_id").where(F.col("fecha_id").isNotNull())
    return keys.join(known, "fecha_id", "left_anti")


def extend_date_dimension(target: DataFrame, new_keys: DataFrame, key: str) -> DataFrame:
    """Add date rows for new day keys, never touching keys already present."""
    return insert_missing(target, date_rows(new_keys, key), "fecha_id")


# --------------------------------------------------------------------------- facts


def doctor_costs(src: Source) -> DataFrame:
    """One row per doctor id seen in invoices or treatments.

    ``invoiced`` sums non-NULL amounts (0 without invoices); ``treatments``
    counts treatments; ``min_treatment`` / ``max_treatment`` are their
    smallest and largest IDs. Invoice dates and statuses are ignored.
    """
    inv = (
        src.facturas.where(F.col("doctores_id_doctor").isNotNull())
        .groupBy(F.col("doctores_id_doctor").alias("doctor_id"))
        .agg(F.coalesce(F.sum("monto"), F.lit(0)).cast("long").alias("invoiced"))
    )
    trt = (
        src.tratamientos.where(F.col("doctores_id_doctor").isNotNull())
        .groupBy(F.col("doctores_id_doctor").alias("doctor_id"))
        .agg(
            F.count(F.lit(1)).alias("treatments"),
            F.min("id_tratamientos").alias("min_treatment"),
            F.max("id_tratamientos").alias("max_treatment"),
        )
    )
    return inv.join(trt, "doctor_id", "full_outer").select(
        "doctor_id",
        F.coalesce("invoiced", F.lit(0)).cast("long").alias("invoiced"),
        F.coalesce("treatments", F.lit(0)).cast("long").alias("treatments"),
        "min_treatment",
        "max_treatment",
    )


def _appointments_with_record(src: Source) -> DataFrame:
    records = src.ficha_consulta.select(
        "id_ficha_consulta", F.col("id_paciente").alias("paciente_id")
    )
    return src.cita.join(records, "id_ficha_consulta", "inner")


def _with_doctor_costs(appointments: DataFrame, src: Source, costs: DataFrame | None = None) -> DataFrame:
    # One row of numbers per doctor, so it is sent to the appointments: moving them
    # instead would bring all of a busy doctor's into one task.
    costs = (doctor_costs(src) if costs is None else costs).withColumnRenamed("doctor_id", "id_doctor")
    return appointments.join(F.broadcast(costs), "id_doctor", "left")


def fact_refresh(src: Source, costs: DataFrame | None = None) -> DataFrame:
    """Appointment facts by the refresh rules (see the module docstring).

    ``costs`` may pass in ``doctor_costs(src)`` computed earlier (a stream
    computes it once for all micro-batches).
    """
    return _refresh_rows(_appointments_with_record(src), src, costs)


def _refresh_rows(appointments: DataFrame, src: Source, costs: DataFrame | None = None) -> DataFrame:
    """Facts by the refresh rules of appointments that have a ``paciente_id``."""
    return _with_doctor_costs(appointments, src, costs).select(
        F.col("id_cita").alias("cita_id"),
        F.col("paciente_id").cast("long"),
        F.col("id_doctor").alias("doctor_id"),
        F.lit(None).cast("long").alias("ficha_id"),
        F.col("fecha").alias("fecha_id"),
        F.col("max_treatment").alias("tratamiento_id"),
        F.coalesce(F.col("invoiced"), F.lit(0)).cast("long").alias("costo"),
        normalize_status("estado").alias("estado"),
        "motivo",
        F.lit(None).cast("int").alias("duracion_min"),
    )


def fact_keys(src: Source) -> DataFrame:
    """The refresh fact's rows without costs and treatments, for counts that need neither."""
    return _appointments_with_record(src).select(
        F.col("id_cita").alias("cita_id"), F.col("paciente_id").cast("long"), F.col("id_doctor").alias("doctor_id"),
        F.col("fecha").alias("fecha_id"), normalize_status("estado").alias("estado"))


def fact_initial(src: Source) -> DataFrame:
    """Appointment facts by the first-load rules (see the module docstring)."""
    patients = key_sets({"paciente": (src.paciente, "id_paciente")})["paciente"]
    # The narrow records are hashed, so that the wide appointments need no sorting.
    records = with_membership(src.ficha_consulta, "id_paciente", patients, "_known").where("_known").hint("shuffle_hash")
    linked = src.with_tables(cita=src.cita.where(F.col("id_cita") != 0), ficha_consulta=records)
    rows = _with_doctor_costs(_appointments_with_record(linked), src)
    multiplier = F.greatest(F.coalesce(F.col("treatments"), F.lit(0)), F.lit(1))
    return rows.select(
        F.col("id_cita").alias("cita_id"),
        F.col("paciente_id").cast("long"),
        F.col("id_doctor").alias("doctor_id"),
        F.col("id_ficha_consulta").alias("ficha_id"),
        F.col("fecha").alias("fecha_id"),
        F.col("min_treatment").alias("tratamiento_id"),
        (F.coalesce(F.col("invoiced"), F.lit(0)) * multiplier).cast("long").alias("costo"),
        normalize_status("estado").alias("estado"),
        "motivo",
        F.lit(None).cast("int").alias("duracion_min"),
    )


def upsert_fact_rows(target: DataFrame, incoming: DataFrame, order_by: str | None = None) -> DataFrame:
    """Merge fact rows by ``cita_id``, overwriting only the refreshable columns, never deleting."""
    return upsert(target, incoming, "cita_id", FACT_UPDATE_COLUMNS, order_by).select(*FACT_COLUMNS)


def unknown_dimensions(rows: DataFrame, dim_paciente: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Add ``reason``: 'unknown_patient' or 'unknown_doctor' if such an ID has no dimension row, else NULL."""
    return _with_reason(rows, key_sets({"dim_paciente": (dim_paciente, "paciente_id"), "dim_doctor": (dim_doctor, "doctor_id")}))


def _with_reason(rows: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """:func:`unknown_dimensions` by the key sets of both dimensions."""
    tagged = with_membership(rows, "paciente_id", known["dim_paciente"], "_pk")
    return with_membership(tagged, "doctor_id", known["dim_doctor"], "_dk").withColumn(
        "reason",
        F.when(F.col("paciente_id").isNotNull() & F.col("_pk").isNull(), F.lit("unknown_patient"))
        .when(F.col("doctor_id").isNotNull() & F.col("_dk").isNull(), F.lit("unknown_doctor")),
    ).drop("_pk", "_dk")


def quarantine_unknown_dimensions(facts: DataFrame, dim_paciente: DataFrame,
                                  dim_doctor: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split facts into (loadable, quarantined): a non-NULL patient or doctor must have a dimension row."""
    tagged = unknown_dimensions(facts, dim_paciente, dim_doctor)
    return (
        tagged.where(F.col("reason").isNull()).select(*FACT_COLUMNS),
        tagged.where(F.col("reason").isNotNull()),
    )


# --------------------------------------------------------------------------- loads


def fact_year(fecha_id: str = "fecha_id"):
    """Partition column of the fact: the year of its day key (``fecha_id div 10000``)."""
    return F.expr(f"{fecha_id} div 10000").cast("int")


def audit_keys(tables: dict[str, DataFrame], keys: dict[str, str]) -> None:
    """Raise ``KeyCollisionError`` if any table repeats or nulls its integer key (tables checked concurrently)."""
    def offenders(name: str, key: str) -> list:
        if repeated_buckets(tables[name], key).isEmpty():
            return []
        return (
            tables[name].groupBy(key).count()
            .where(F.col(key).isNull() | (F.col("count") > 1))
            .limit(5).collect()
        )

    with ThreadPoolExecutor(max_workers=max(1, min(len(keys), 8))) as pool:
        found = {name: pool.submit(offenders, name, key) for name, key in keys.items()}
    for name, future in found.items():
        bad = future.result()
        if bad:
            raise KeyCollisionError(f"{name}.{keys[name]} is not a key: {[tuple(r) for r in bad]}")


def _warehouse_tables(src: Source, fact: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_paciente": dim_patient(src),
        "dim_doctor": dim_doctor(src),
        "dim_tratamiento": dim_treatment(src),
        "dim_tiempo": dim_date(src),
        "hechos_citas": fact,
    }


def write_warehouse(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                    extra: dict[str, DataFrame] | None = None) -> str:
    """Write warehouse tables (the fact partitioned by year) as one version and commit it if their keys are unique.

    Keys are checked in the files as written, so nothing is computed twice. A
    table that is not given stays as the version before has it.
    """
    out = dict(tables)
    if "hechos_citas" in out:
        out["hechos_citas"] = out["hechos_citas"].withColumn("anio", fact_year())
    out.update(extra or {})

    def check(version: str) -> None:
        written = {name: spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(f"{version}/{name}") for name in tables}
        audit_keys(written, {name: WAREHOUSE_KEYS[name] for name in tables})

    return store.write_version(spark, root, out, partition_by={"hechos_citas": ["anio"]}, check=check)


def _year_key() -> F.Column:
    """The fact's partition, with -1 for facts without a day."""
    return F.coalesce("anio", F.lit(-1))


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact with its year ``anio``: each year from the newest version that holds it."""
    schema, parts, seen = WAREHOUSE_SCHEMAS["hechos_citas"], [], []
    for version, tables in reversed(store.version_contents(spark, root)):
        if YEARS in tables:
            rows = spark.read.schema(schema).parquet(f"{version}/{YEARS}")
            years = [int(y) for y in store.partition_values(spark, f"{version}/{YEARS}", "anio", "-1")]
            parts.append(rows.where(_year_key().isin([y for y in years if y not in seen])))
            seen += years
        if "hechos_citas" in tables:
            rows = spark.read.schema(schema).parquet(f"{version}/hechos_citas")
            return reduce(DataFrame.unionByName, [*parts, rows.where(~_year_key().isin(seen)) if seen else rows])
    raise FileNotFoundError(f"no warehouse under {root}")


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five tables of the warehouse, each as last committed."""
    # An empty table leaves no rows to tell its columns from, so all schemas are given.
    dimensions = {name: store.read_current(spark, root, name, WAREHOUSE_SCHEMAS[name]) for name in DIMENSION_KEYS}
    return dimensions | {"hechos_citas": read_fact(spark, root).drop("anio")}


def initial_warehouse_load(src: Source, root: str) -> DataFrame:
    """First load of an empty warehouse under ``root``; returns the fact as written.

    Loads are plain inserts into empty tables, so a repeated key in any
    dimension or in the fact fails the job and no warehouse appears.
    """
    write_warehouse(src.spark, root, _warehouse_tables(src, fact_initial(src)))
    return read_warehouse(src.spark, root)["hechos_citas"]


def refresh_warehouse(src: Source, root: str) -> DataFrame:
    """Repeatable refresh of the warehouse under ``root`` from the full source.

    Dimensions are upserted (changed attributes overwritten, nothing deleted),
    missing dates are inserted, and the fact is upserted on its four
    refreshable columns. Fact rows whose patient or doctor has no dimension
    row are quarantined next to the warehouse instead of loaded. The new version
    becomes visible only once it is complete and its keys are found unique, and
    a second refresh over the same source changes nothing.
    Returns the fact as written.
    """
    spark = src.spark
    old = read_warehouse(spark, root)
    patients, doctors = dim_patient(src), dim_doctor(src)
    persons = key_sets({"persona": (src.persona, "id_persona")})["persona"]
    named = with_membership(src.paciente, "id_persona", persons, "_person").where("_person").select(
        F.col("id_paciente").alias("paciente_id"))
    keys = key_sets({
        "patients": (named, "paciente_id"),
        "dim_paciente": (named.union(old["dim_paciente"].select("paciente_id")), "paciente_id"),
        "dim_doctor": (doctors.select("doctor_id").union(old["dim_doctor"].select("doctor_id")), "doctor_id"),
        "facts": (old["hechos_citas"], "cita_id"),
    })
    # All attributes of a patient are overwritten, so only patients who are gone come from the old rows.
    gone = with_membership(old["dim_paciente"], "paciente_id", keys["patients"], "_now").where("_now IS NULL").drop("_now")
    dims = {
        "dim_paciente": patients.unionByName(gone),
        "dim_doctor": upsert(old["dim_doctor"], doctors, "doctor_id"),
        "dim_tratamiento": upsert(old["dim_tratamiento"], dim_treatment(src), "tratamiento_id"),
        "dim_tiempo": insert_missing(old["dim_tiempo"], dim_date(src), "fecha_id"),
    }
    fact, quarantined = _refreshed_fact(src, old["hechos_citas"], keys)
    write_warehouse(spark, root, {**dims, "hechos_citas": fact}, extra={"hechos_citas_quarantine": quarantined})
    return read_warehouse(spark, root)["hechos_citas"]


def _refreshed_fact(src: Source, old: DataFrame, keys: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The stored fact ``old`` upserted from the full source, and the facts quarantined.

    ``keys`` holds the sets of known patients, known doctors and stored facts. A
    stored fact keeps its patient, so its appointment only needs to have a record
    of a known one, which a set of records tells without a join. Only the other
    appointments are joined to their records, and only facts near a changed
    appointment are joined to theirs.
    """
    records = with_membership(src.ficha_consulta, "id_paciente", keys["dim_paciente"], "_known").where(
        "id_paciente IS NULL OR _known")
    sound = key_sets({"records": (records, "id_ficha_consulta")})["records"]
    cita = with_membership(src.cita, "id_ficha_consulta", sound, "_sound")
    cita = with_membership(cita, "id_doctor", keys["dim_doctor"], "_doctor")
    cita = with_membership(cita, "id_cita", keys["facts"], "_stored").withColumn(
        "_update", F.expr("_sound IS NOT NULL AND _stored IS NOT NULL AND (id_doctor IS NULL OR _doctor IS NOT NULL)"))
    updates = cita.where("_update").select(
        F.col("id_cita").alias("cita_id"), F.col("id_doctor").alias("doctor_id"), normalize_status("estado").alias("estado"), "motivo")
    rest = cita.where("NOT _update").select(*src.cita.columns)
    named = key_sets({"records": (rest, "id_ficha_consulta")})["records"]
    records = with_membership(src.ficha_consulta, "id_ficha_consulta", named, "_named").where("_named")
    others = stored(_with_reason(fact_refresh(src.with_tables(cita=rest, ficha_consulta=records)), keys))
    # Those without a reason against them aren't stored yet, or they would be updates.
    fact = _updated_facts(old, updates, doctor_costs(src)).unionByName(
        others.where("reason IS NULL").select(*old.columns))
    return fact.select(*FACT_COLUMNS), others.where("reason IS NOT NULL")


def _updated_facts(old: DataFrame, updates: DataFrame, costs: DataFrame) -> DataFrame:
    """Stored facts with the refreshable columns as in ``updates``, which has doctor, status and reason by ``cita_id``.

    Cost and treatment follow from the doctor. Where an appointment's own values are
    as stored, they are filled in without moving the fact.
    """
    named = key_sets({"updates": (updates, "cita_id")})["updates"]
    tagged = with_membership(old, "cita_id", named, "_update")
    facts, changes = with_difference([tagged.where("_update"), updates], "cita_id", ["doctor_id", "estado", "motivo"], "_differs")
    same = facts.where("_differs IS NULL").withColumn("id_doctor", F.col("doctor_id"))
    changes = changes.where("_differs").select("cita_id", F.col("doctor_id").alias("id_doctor"), "estado", "motivo")
    changed = facts.where("_differs").drop("estado", "motivo").join(changes, "cita_id")
    priced = same.unionByName(changed).drop("costo", "tratamiento_id").join(
        F.broadcast(costs.withColumnRenamed("doctor_id", "id_doctor")), "id_doctor", "left")
    return tagged.where("_update IS NULL").select(*old.columns).unionByName(priced.withColumns({
        "costo": F.coalesce("invoiced", F.lit(0)).cast("long"), "tratamiento_id": F.col("max_treatment")}).select(*old.columns))


def refresh_changed_facts(src: Source, root: str, appointments: DataFrame, doctors: DataFrame | None = None) -> DataFrame:
    """Refresh only the facts that changes affect, with the same result as a full refresh of the fact.

    ``appointments`` names changed rows of ``cita`` by ``id_cita``. ``doctors`` names by ``id_doctor``
    those whose invoices or treatments changed, as these set the cost of all their appointments. Only
    affected facts are computed, and only the years they lie in are written anew; the other years stay in
    the versions that hold them. Returns the whole fact.
    """
    spark = src.spark
    dw, fact = read_warehouse(spark, root), read_fact(spark, root)
    named = appointments.select("id_cita").distinct()
    affected = src.cita.join(named, "id_cita", "left_semi")
    if doctors is not None:
        affected = affected.unionByName(src.cita.join(named, "id_cita", "left_anti").join(
            doctors.select("id_doctor").distinct(), "id_doctor", "left_semi").select(*affected.columns))
    affected = stored(affected)
    loadable, quarantined = quarantine_unknown_dimensions(
        fact_refresh(src.with_tables(cita=affected)), dw["dim_paciente"], dw["dim_doctor"])
    incoming = stored(loadable)
    places = incoming.select("cita_id", fact_year().alias("_new")).join(
        fact.select("cita_id", _year_key().alias("_old")), "cita_id", "left")
    # A stored fact keeps its day, so it stays in its year. There are as many values as years.
    years = [r[0] for r in places.select(F.coalesce("_old", "_new", F.lit(-1))).distinct().collect()]
    merged = merge_changes(fact.where(_year_key().isin(years)).drop("anio"), incoming, "cita_id", FACT_UPDATE_COLUMNS)
    store.write_version(spark, root, {
        YEARS: merged.withColumn("anio", fact_year()), "hechos_citas_quarantine": quarantined,
        "dim_tiempo": insert_missing(dw["dim_tiempo"], date_rows(affected.select(F.col("fecha").alias("fecha_id"))), "fecha_id"),
    }, partition_by={YEARS: ["anio"]})
    return read_fact(spark, root).drop("anio")


def changed_appointments(src: Source) -> DataFrame:
    """``cita`` with the appointment change log merged in.

    The entry with the largest ``seq`` of an appointment counts, whatever the
    order of arrival.
    """
    latest = latest_per_key(src.cambios_citas.drop("recibido"), "id_cita", "seq").drop("seq")
    return merge_changes(src.cita, latest, "id_cita")


def load_visit_durations(src: Source, root: str) -> DataFrame:
    """Fill ``duracion_min`` of the stored fact from the booking table and return average durations.

    Every fact whose appointment was booked takes the duration as booked, even
    NULL; nothing else changes, and a later refresh keeps it. The averages are
    per year, month name, specialty and status, as in the efficiency report.
    """
    spark = src.spark
    fact = read_warehouse(spark, root)["hechos_citas"]
    booked = src.agenda_citas.select(F.col("id_cita").alias("cita_id"), "duracion_min")
    write_warehouse(spark, root, {"hechos_citas": update_matched(fact, booked, "cita_id", ["duracion_min"])})
    dw = read_warehouse(spark, root)
    per_day = dw["hechos_citas"].groupBy("fecha_id", "doctor_id", "estado").agg(
        F.count("*").alias("n"), F.count("duracion_min").alias("known"), F.sum("duracion_min").alias("minutes"))
    return (
        per_day.join(dw["dim_tiempo"].select("fecha_id", "anio", "nombre_mes"), "fecha_id")
        .join(dw["dim_doctor"].select("doctor_id", "especialidad"), "doctor_id")
        .groupBy("anio", "nombre_mes", "especialidad", "estado")
        .agg(F.sum("n").alias("total_citas"), F.sum("known").alias("con_duracion"), F.sum("minutes").alias("minutes"))
        .withColumn("duracion_promedio_min", F.try_divide(F.col("minutes").cast("double"), F.col("con_duracion")))
        .drop("minutes")
    )


def repair_stale_facts(src: Source, root: str) -> DataFrame:
    """Bring date, doctor, patient and record of stored facts up to date, which a refresh never does.

    Returns a row for each fact in which one of them changed, with the values
    after the repair and, ending in ``_antes``, before it. Facts whose
    appointment is gone or names an unknown patient or doctor stay as they are, and a
    fact without a record keeps none. Only changed facts are reported, so a second
    repair returns no rows.
    """
    spark = src.spark
    dw = read_warehouse(spark, root)
    columns = ("paciente_id", "doctor_id", "fecha_id", "ficha_id")
    now = _appointments_with_record(src).select(
        F.col("id_cita").alias("cita_id"), "paciente_id", F.col("id_doctor").alias("doctor_id"),
        F.col("fecha").alias("fecha_id"), F.col("id_ficha_consulta").alias("ficha_id"))
    now = unknown_dimensions(now, dw["dim_paciente"], dw["dim_doctor"]).where("reason IS NULL").drop("reason")
    before = dw["hechos_citas"].select("cita_id", *(F.col(c).alias(f"{c}_antes") for c in columns))
    same = F.lit(True)
    for column in columns:
        same &= F.col(column).eqNullSafe(F.col(f"{column}_antes"))
    repaired = stored(now.join(before, "cita_id").withColumn(
        "ficha_id", F.when(F.col("ficha_id_antes").isNotNull(), F.col("ficha_id"))).where(~same))
    write_warehouse(spark, root, {"hechos_citas": update_matched(dw["hechos_citas"], repaired, "cita_id", columns)})
    return repaired.select("cita_id", *columns, *(f"{c}_antes" for c in columns))


def export_fact_by_year(facts: DataFrame, root: str) -> DataFrame:
    """Write facts partitioned by year under ``root`` as a new committed copy.

    Returns ``anio, fact_rows`` read back from the written files, so a report
    on one year reads only that year's directory.
    """
    spark = facts.sparkSession
    store.write_version(spark, root, {"hechos_citas": facts.withColumn("anio", fact_year())},
                        partition_by={"hechos_citas": ["anio"]})
    written = store.read_current(spark, root, "hechos_citas", _by_year(facts.schema))
    return written.groupBy(F.col("anio").cast("int").alias("anio")).agg(
        F.count(F.lit(1)).alias("fact_rows")
    )


def warehouse_reconciliation(src: Source) -> DataFrame:
    """Where each source appointment ends up in a refresh: loaded, or dropped for which reason.

    First matching outcome: 'no_record' (no consultation record), then
    'unknown_patient', then 'unknown_doctor', else 'loaded'.
    """
    records = src.ficha_consulta.select("id_ficha_consulta", "id_paciente", F.lit(True).alias("_rec"))
    patients = src.paciente.select("id_paciente", F.lit(True).alias("_pat"))
    doctors = src.doctores.select("id_doctor", F.lit(True).alias("_doc"))
    rows = (
        src.cita.select("id_cita", "id_ficha_consulta", "id_doctor")
        .join(records, "id_ficha_consulta", "left")
        .join(patients, "id_paciente", "left")
        .join(doctors, "id_doctor", "left")
    )
    outcome = (
        F.when(F.col("_rec").isNull(), F.lit("no_record"))
        .when(F.col("id_paciente").isNotNull() & F.col("_pat").isNull(), F.lit("unknown_patient"))
        .when(F.col("id_doctor").isNotNull() & F.col("_doc").isNull(), F.lit("unknown_doctor"))
        .otherwise(F.lit("loaded"))
    )
    return rows.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("appointments"))
