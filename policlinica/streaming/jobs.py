"""Continuous intake and fact maintenance with Structured Streaming.

Each stream reads a feed (or the appointment table) with its declared schema
and hands every micro-batch to ``foreachBatch``, which runs the same batch job
as the non-streaming version against what earlier batches already stored.
Every micro-batch writes its outputs into a directory committed under its
batch id, and a batch that is already committed is skipped. With Spark's
checkpointed offsets this makes the sinks exactly-once: after a stop and a
restart, a replayed batch neither loses nor repeats rows. Outputs are read
back as the union of committed batches.

Entries must arrive in ``seq`` order across micro-batches (as a feed appends
them); redelivered copies of an entry already registered are dropped, and
new IDs continue from the current maxima, so the outcome does not depend on
how the stream is cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from policlinica.functions.dates import utc_date, ymd_to_date
from policlinica.operators.cache import cache_scope, persist
from policlinica.operators.merge import latest_per_key
from policlinica.plans import intake, warehouse
from policlinica.schemas import ALL_SCHEMAS, CITA, FICHA_CONSULTA, HECHOS_CITAS, PACIENTE, PERSONA
from policlinica.sources import store
from policlinica.sources.tables import Source, table_path

PATIENT_OUTCOMES = StructType([
    StructField("seq", LongType()), StructField("reject_reason", StringType()),
    StructField("id_persona", LongType()), StructField("id_paciente", LongType()),
    StructField("rut", StringType()), StructField("nombre", StringType()), StructField("apellido", StringType()),
    StructField("fecha_nacimiento", DateType()), StructField("telefono", StringType()),
    StructField("direccion", StringType()),
])
APPOINTMENT_OUTCOMES = StructType([
    StructField("seq", LongType()), StructField("reject_reason", StringType()),
    StructField("id_cita", LongType()), StructField("id_paciente", LongType()),
    StructField("id_doctor", LongType()), StructField("fecha", CITA["fecha"].dataType),
    StructField("estado", StringType()), StructField("motivo", StringType()),
    StructField("id_ficha_consulta", LongType()),
])
_ENTRY_DAYS = StructType([StructField("seq", LongType()), StructField("recibido_dia", DateType()),
                          StructField("accepted", BooleanType())])


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Stream a table of ``source_dir`` with its declared schema.

    A table stored as a directory is streamed from that directory; a table
    stored as a single file is streamed from its folder, filtered to the file.
    """
    reader = spark.readStream.schema(ALL_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(source_dir, name)
    if store.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))


def _start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "30 seconds")
    return writer.start()


def _stored(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    return store.read_batches(spark, root, name, schema).drop("_batch")


def _new_entries(spark: SparkSession, root: str, batch: DataFrame, outcomes_schema: StructType) -> DataFrame:
    """Rows of a micro-batch whose ``seq`` no earlier batch registered (redelivered copies drop out).

    Entries arrive in ``seq`` order, so only earlier outcomes with a ``seq`` at
    least the batch's smallest can match; that filter reaches the Parquet
    statistics and skips the files of older batches.
    """
    batch = persist(batch)
    low = batch.agg(F.min("seq")).first()[0]
    if low is None:
        return batch
    done = _stored(spark, root, "outcomes", outcomes_schema).select("seq").where(F.col("seq") >= F.lit(low))
    return persist(batch.join(done, "seq", "left_anti"))


# --------------------------------------------------------------------------- patients


def start_patient_registration(src: Source, feed: DataFrame, root: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Register a streamed patient feed batch by batch into committed batch outputs under ``root``."""
    spark = src.spark

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.committed_batches(spark, root):
            return
        with cache_scope():
            entries = _new_entries(spark, root, batch, PATIENT_OUTCOMES)
            current = src.with_tables(
                lote_pacientes=entries,
                persona=src.persona.unionByName(_stored(spark, root, "persona", PERSONA)),
                paciente=src.paciente.unionByName(_stored(spark, root, "paciente", PACIENTE)),
            )
            outcomes = persist(intake.register_patients(current))
            store.write_batch(spark, root, batch_id, {
                "outcomes": outcomes,
                "persona": intake.new_persona_rows(outcomes),
                "paciente": intake.new_paciente_rows(outcomes),
            })

    return _start(feed, process, checkpoint, available_now)


def registered_patients(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of every entry registered so far by the patient stream."""
    return _stored(spark, root, "outcomes", PATIENT_OUTCOMES)


# --------------------------------------------------------------------------- appointments


def start_appointment_registration(src: Source, feed: DataFrame, root: str, checkpoint: str,
                                   available_now: bool = True) -> StreamingQuery:
    """Register a streamed booking feed batch by batch, with per-day counts of outcomes."""
    spark = src.spark

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.committed_batches(spark, root):
            return
        with cache_scope():
            entries = _new_entries(spark, root, batch, APPOINTMENT_OUTCOMES)
            current = src.with_tables(
                lote_citas=entries,
                ficha_consulta=src.ficha_consulta.unionByName(
                    _stored(spark, root, "ficha_consulta", FICHA_CONSULTA)),
                cita=src.cita.unionByName(_stored(spark, root, "cita", CITA)),
            )
            outcomes = persist(intake.register_appointments(current))
            days = intake.distinct_entries(entries).select("seq", utc_date("recibido").alias("recibido_dia")).join(
                outcomes.select("seq", F.col("reject_reason").isNull().alias("accepted")), "seq")
            store.write_batch(spark, root, batch_id, {
                "outcomes": outcomes,
                "ficha_consulta": intake.new_ficha_rows(outcomes),
                "cita": intake.new_cita_rows(outcomes),
                "entry_days": days,
            })

    return _start(feed, process, checkpoint, available_now)


def registered_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of every booking registered so far by the booking stream."""
    return _stored(spark, root, "outcomes", APPOINTMENT_OUTCOMES)


def daily_intake_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of receipt: distinct entries, accepted and rejected, across all batches so far.

    Late entries count on their own day, whatever batch brought them.
    """
    days = _stored(spark, root, "entry_days", _ENTRY_DAYS)
    return days.groupBy("recibido_dia").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )


# --------------------------------------------------------------------------- fact


def start_fact_maintenance(src: Source, appointments: DataFrame, root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the refresh fact current from a stream of appointments (static records, invoices, treatments).

    The per-doctor invoice totals and treatment IDs are computed once for the
    stream. Each micro-batch reads only the consultation records it names: the
    record table is semi-joined against the batch's record IDs, which adaptive
    execution broadcasts when they are few.
    """
    spark = src.spark
    costs = persist(warehouse.doctor_costs(src))

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.committed_batches(spark, root):
            return
        with cache_scope():
            batch = persist(batch)
            wanted = batch.select("id_ficha_consulta").where(F.col("id_ficha_consulta").isNotNull()).distinct()
            records = src.ficha_consulta.select("id_ficha_consulta", "id_paciente").join(wanted,
                                 "id_ficha_consulta", "left_semi")
            facts = warehouse.fact_refresh(src.with_tables(cita=batch, ficha_consulta=records), costs)
            store.write_batch(spark, root, batch_id, {"hechos_citas": facts})

    return _start(appointments, process, checkpoint, available_now)


def maintained_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact as maintained so far: per appointment, the row of the latest batch that carried it."""
    rows = store.read_batches(spark, root, "hechos_citas", HECHOS_CITAS)
    return latest_per_key(rows, "cita_id", "_batch").select(*[f.name for f in HECHOS_CITAS.fields])


# --------------------------------------------------------------------------- totals

TOTAL_KEYS = ["anio", "mes", "doctor_id", "estado"]
_TOTALS = StructType([
    StructField("anio", IntegerType()), StructField("mes", IntegerType()), StructField("doctor_id", LongType()),
    StructField("estado", StringType()), StructField("total_citas", LongType()), StructField("costo", LongType()),
])
# What each appointment adds to the totals now, and the change that says so. Without a fact it adds nothing.
_SHARES = StructType([StructField("cita_id", LongType()), StructField("seq", LongType()), *_TOTALS.fields])


def _shares(facts: DataFrame) -> DataFrame:
    day = ymd_to_date("fecha_id")
    return facts.select("cita_id", F.year(day).alias("anio"), F.month(day).alias("mes"), "doctor_id", "estado",
                        F.lit(1).cast("long").alias("total_citas"), "costo")


def _summed(shares: DataFrame) -> DataFrame:
    return shares.groupBy(*TOTAL_KEYS).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total_citas", "costo")))


def start_total_maintenance(src: Source, changes: DataFrame, root: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep appointment counts and costs current from a stream of changed appointments.

    The first start stores what every appointment adds to the totals. A
    micro-batch then takes away what its appointments added before, and adds what they do
    now; both are looked up by ID, and files without such IDs are skipped. A
    change counts only if its ``seq`` is above that of the last one applied to
    the appointment, so copies and late old changes do nothing.
    """
    spark, base = src.spark, f"{root}/base"
    costs = persist(warehouse.doctor_costs(src))
    if store.current_version(spark, base) is None:
        shares = _shares(warehouse.fact_refresh(src, costs))
        store.write_version(spark, base, {
            "shares": shares.repartitionByRange("cita_id").sortWithinPartitions("cita_id"), "totals": _summed(shares)})

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.committed_batches(spark, root):
            return
        with cache_scope():
            latest = persist(latest_per_key(batch.drop("recibido"), "id_cita", "seq"))
            low, high = latest.agg(F.min("id_cita"), F.max("id_cita")).first()
            near = F.col("cita_id").between(low, high) if low is not None else F.lit(False)
            ids = latest.select(F.col("id_cita").alias("cita_id"), F.col("seq").alias("_seq"))
            first = store.read_current(spark, base, "shares").where(near).withColumn("seq", F.lit(-1).cast("long"))
            known = first.unionByName(_stored(spark, root, "shares", _SHARES).where(near)).join(ids, "cita_id", "left_semi")
            before = persist(latest_per_key(known, "cita_id", "seq"))
            new = persist(ids.join(before.select("cita_id", "seq"), "cita_id", "left").where(
                F.col("seq").isNull() | (F.col("seq") < F.col("_seq"))).select("cita_id", "_seq"))
            cita = latest.join(new.select(F.col("cita_id").alias("id_cita")), "id_cita", "left_semi").drop("seq")
            records = src.ficha_consulta.join(cita.select("id_ficha_consulta").distinct(), "id_ficha_consulta", "left_semi")
            facts = _shares(warehouse.fact_refresh(src.with_tables(cita=cita, ficha_consulta=records), costs))
            now = persist(new.withColumnRenamed("_seq", "seq").join(facts, "cita_id", "left"))
            gone = before.join(new, "cita_id", "left_semi").withColumns(
                {c: -F.col(c) for c in ("total_citas", "costo")})
            store.write_batch(spark, root, batch_id, {
                "shares": now.select(*_SHARES.names),
                "totals": _summed(now.unionByName(gone).where("total_citas IS NOT NULL")).select(*_TOTALS.names)})

    return _start(changes, process, checkpoint, available_now)


def appointment_totals(spark: SparkSession, root: str) -> DataFrame:
    """``anio, mes, doctor_id, estado, total_citas, costo`` after all changes so far; empty groups are gone."""
    first = store.read_current(spark, f"{root}/base", "totals", _TOTALS)
    return _summed(first.unionByName(_stored(spark, root, "totals", _TOTALS))).where("total_citas > 0")
