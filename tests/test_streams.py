"""Streams survive stops and restarts: the final outputs equal the batch jobs over the whole feed."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from policlinica.plans import intake, warehouse
from policlinica.schemas import ALL_SCHEMAS
from policlinica.sources.tables import Source, read_table
from policlinica.streaming import jobs as streams


def split_feed(spark, data_dir: Path, work: str, name: str, order: str, parts: int) -> tuple[Source, str]:
    """Copy the small tables, with the feed ``name`` cut into ``parts`` files in ``order`` order."""
    source = str(data_dir / "sf0.001")
    feed = read_table(spark, source, name)
    bounds = feed.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = feed
        if edges[i] is not None:
            part = part.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order) <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{work}/incoming/{name}/part{i}")
    return Source(spark, source), f"{work}/incoming/{name}"


def stream_parts(spark, src, incoming: str, name: str, start, root: str, upto: int) -> None:
    """Run the stream over the first ``upto`` part folders present, then stop."""
    landing = f"{root}/landing"
    for i in range(upto):
        part = spark.read.schema(ALL_SCHEMAS[name]).parquet(f"{incoming}/part{i}")
        target = f"{landing}/part{i}"
        if not Path(target).exists():
            part.coalesce(1).write.parquet(target)
    stream = spark.readStream.schema(ALL_SCHEMAS[name]).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(landing)
    start(src, stream, f"{root}/sink", f"{root}/checkpoint").awaitTermination()


def rows(df, key="seq"):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def test_patient_stream_with_restarts_equals_batch(spark, data_dir, work):
    src, incoming = split_feed(spark, data_dir, work, "lote_pacientes", "seq", 3)
    for upto in (1, 1, 3, 3):   # stop after one part, restart twice with nothing new or more parts
        stream_parts(spark, src, incoming, "lote_pacientes", streams.start_patient_registration, work, upto)
    got = streams.registered_patients(spark, f"{work}/sink")
    assert rows(got) == rows(intake.register_patients(src))


def test_booking_stream_with_restarts_equals_batch_and_counts_days(spark, data_dir, work):
    src, incoming = split_feed(spark, data_dir, work, "lote_citas", "seq", 3)
    for upto in (2, 2, 3):
        stream_parts(spark, src, incoming, "lote_citas", streams.start_appointment_registration, work, upto)
    got = streams.registered_appointments(spark, f"{work}/sink")
    expected = intake.register_appointments(src)
    assert rows(got) == rows(expected)
    days = streams.daily_intake_counts(spark, f"{work}/sink").collect()
    assert sum(r.entries for r in days) == expected.count()
    assert all(r.entries == r.accepted + r.rejected for r in days)
    assert sum(r.accepted for r in days) == expected.where("reject_reason IS NULL").count()


def test_fact_stream_equals_refresh_fact(spark, data_dir, work):
    src, incoming = split_feed(spark, data_dir, work, "cita", "id_cita", 4)
    for upto in (1, 4, 4):
        stream_parts(spark, src, incoming, "cita", streams.start_fact_maintenance, work, upto)
    got = streams.maintained_fact(spark, f"{work}/sink")
    assert rows(got) == rows(warehouse.fact_refresh(src))


def test_copies_redelivered_in_a_later_batch_register_once(spark, data_dir, work):
    src, incoming = split_feed(spark, data_dir, work, "lote_pacientes", "seq", 2)
    early = spark.read.schema(ALL_SCHEMAS["lote_pacientes"]).parquet(f"{incoming}/part0")
    early.orderBy("seq").limit(5).coalesce(1).write.parquet(f"{incoming}/part2")   # copies of registered entries
    for upto in (1, 3):
        stream_parts(spark, src, incoming, "lote_pacientes", streams.start_patient_registration, work, upto)
    got = streams.registered_patients(spark, f"{work}/sink")
    assert got.count() == got.select("seq").distinct().count()
    assert rows(got) == rows(intake.register_patients(src))


def test_totals_after_restarts_copies_and_late_changes_equal_a_recount(spark, data_dir, work):
    src, incoming = split_feed(spark, data_dir, work, "cambios_citas", "seq", 3)
    # The newest changes come first; the last part repeats some of them.
    early = spark.read.schema(ALL_SCHEMAS["cambios_citas"]).parquet(f"{incoming}/part2")
    early.limit(20).coalesce(1).write.parquet(f"{incoming}/part3")
    for number, part in enumerate((2, 0, 1, 3)):
        spark.read.schema(early.schema).parquet(f"{incoming}/part{part}").coalesce(1).write.parquet(
            f"{incoming}/mixed/part{number}")
    for upto in (1, 1, 4):
        stream_parts(spark, src, f"{incoming}/mixed", "cambios_citas", streams.start_total_maintenance, work, upto)
    facts = warehouse.fact_refresh(src.with_tables(cita=warehouse.changed_appointments(src)))
    expected = streams._summed(streams._shares(facts))
    assert sorted(map(str, streams.appointment_totals(spark, f"{work}/sink").collect())) == sorted(map(str, expected.collect()))
