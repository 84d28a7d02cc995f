"""Warehouse loads, source loads and exports that write: keys, idempotence and read-back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from policlinica.operators.merge import KeyCollisionError, append_rows
from policlinica.plans import intake, quality, warehouse
from policlinica.sources import snapshot, store
from policlinica.sources.tables import Source


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Source(spark, str(data_dir / "sf0.001"))


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_twice_changes_nothing_and_keeps_first_load_columns(src, work):
    root = f"{work}/dw"
    initial = warehouse.initial_warehouse_load(src, root)
    assert sorted_rows(initial) == sorted_rows(warehouse.fact_initial(src))
    once = sorted_rows(warehouse.refresh_warehouse(src, root))
    twice = sorted_rows(warehouse.refresh_warehouse(src, root))
    assert once == twice
    first = {r.cita_id: r for r in initial.collect()}
    refreshed = {r[0]: r for r in once}
    for cita_id, row in first.items():
        assert refreshed[cita_id][3] == row.ficha_id      # ficha_id is never refreshed
    assert len(store.committed_versions(src.spark, root)) == 3
    tables = warehouse.read_warehouse(src.spark, root)
    assert tables["dim_tiempo"].count() == warehouse.dim_date(src).count()


def test_initial_load_fails_on_a_repeated_key_before_writing(spark, src, work):
    cita = src.cita
    doubled = src.with_tables(cita=cita.unionByName(cita.where(F.col("id_cita") == 2)))
    with pytest.raises(KeyCollisionError):
        warehouse.initial_warehouse_load(doubled, f"{work}/dw")
    assert store.committed_versions(spark, f"{work}/dw") == []


def test_export_by_year_reads_back_the_fact(spark, src, work):
    facts = warehouse.fact_refresh(src)
    counts = warehouse.export_fact_by_year(facts, f"{work}/export")
    assert counts.agg(F.sum("fact_rows")).first()[0] == facts.count()
    written = store.read_current(spark, f"{work}/export", "hechos_citas").drop("anio")
    assert sorted_rows(written.select(*facts.columns)) == sorted_rows(facts)
    year = store.read_current(spark, f"{work}/export", "hechos_citas").where("anio = 2020")
    assert "PartitionFilters: [isnotnull(anio" in year._jdf.queryExecution().executedPlan().toString()


def test_source_load_rejects_only_bad_birth_numbers(spark, src, work):
    counts = {r.table_name: r for r in quality.load_source_tables(src, f"{work}/src").collect()}
    assert len(counts) == 9
    assert all(r.rows_read == r.rows_written + r.rows_rejected for r in counts.values())
    assert all(r.rows_rejected == 0 for name, r in counts.items() if name != "persona")
    version = store.current_version(spark, f"{work}/src")
    persona = spark.read.parquet(f"{version}/persona")
    assert dict(persona.dtypes)["fecha_nacimiento"] == "date"


def test_snapshot_copies_every_row_once(spark, src, work):
    counts = {r.table_name: r.rows_copied for r in snapshot.snapshot_files(spark, src.source_dir, f"{work}/snap").collect()}
    assert counts == {name: src.table(name).count() for name in counts}
    version = store.current_version(spark, f"{work}/snap")
    copied = spark.read.parquet(f"{version}/cita")
    assert sorted_rows(copied) == sorted_rows(src.cita)


def test_registration_writes_both_tables_from_the_same_rows(spark, src, work):
    outcomes = intake.register_patients(src)
    version = intake.write_patient_registration(src, outcomes, f"{work}/reg")
    persona = spark.read.parquet(f"{version}/persona")
    paciente = spark.read.parquet(f"{version}/paciente")
    accepted = outcomes.where("reject_reason IS NULL").count()
    assert persona.count() == paciente.count() == accepted
    assert paciente.join(persona, "id_persona", "left_anti").count() == 0
    assert paciente.where(F.col("id_cita").isNotNull()).count() == 0
    total = outcomes.count()
    assert total == intake.distinct_entries(src.lote_pacientes).count()


def test_append_appointments_refuses_collisions(spark, src, work):
    appended = intake.append_appointments(src, f"{work}/cita")
    accepted = intake.register_appointments(src).where("reject_reason IS NULL").count()
    assert appended.count() == src.cita.count() + accepted
    stored_again = src.with_tables(lote_citas=src.lote_citas)
    rows = intake.new_cita_rows(intake.register_appointments(stored_again))
    with pytest.raises(KeyCollisionError):
        append_rows(src.cita, rows.unionByName(rows), "id_cita")


def test_intake_session_reaches_the_fact(spark, src, work):
    from policlinica.plans import sessions

    fact = sessions.intake_session_refresh(src, f"{work}/intake", f"{work}/dw")
    patients = intake.register_patients(src)
    bookings = intake.register_appointments(sessions.with_registrations(src, patients=patients))
    accepted = {r.id_cita: r for r in bookings.where("reject_reason IS NULL").collect()}
    rows = {r.cita_id: r for r in fact.collect()}
    assert accepted and set(accepted) <= set(rows)
    for cita_id, booking in accepted.items():
        assert rows[cita_id].paciente_id == booking.id_paciente
        assert rows[cita_id].fecha_id == booking.fecha
    assert len(rows) == fact.count()
    new_patients = {r.id_paciente for r in patients.where("reject_reason IS NULL").collect()}
    before = {r.id_paciente for r in src.paciente.select("id_paciente").collect()}
    assert new_patients.isdisjoint(before)


def test_registrations_of_empty_feeds(spark, src):
    empty = src.with_tables(lote_pacientes=src.lote_pacientes.limit(0), lote_citas=src.lote_citas.limit(0))
    assert intake.register_patients(empty).count() == 0
    assert intake.register_appointments(empty).count() == 0
    assert intake.intake_rejection_summary(empty).count() == 0


def test_rejected_persons_are_counted_from_their_own_table(spark, src, work):
    persona = spark.createDataFrame([(1, "a", "b", 20000101, None), (2, "c", "d", 20000230, None), (3, "e", "f", 0, None),
                                     (4, "g", "h", None, None)], src.persona.schema)
    row = quality.load_source_tables(src.with_tables(persona=persona), f"{work}/s").where("table_name = 'persona'").first()
    assert (row.rows_read, row.rows_written, row.rows_rejected) == (4, 2, 2)


def test_empty_fact_is_written_and_read_back(spark, src, work):
    bare = src.with_tables(cita=src.cita.limit(0))
    assert warehouse.initial_warehouse_load(bare, f"{work}/w").count() == 0
    assert warehouse.refresh_warehouse(bare, f"{work}/w").count() == 0
    assert warehouse.export_fact_by_year(warehouse.fact_refresh(bare), f"{work}/x").count() == 0
    assert warehouse.refresh_warehouse(src, f"{work}/w").count() > 0  # a later refresh finds the appointments


def test_change_log_reaches_the_stored_warehouse(spark, src, work):
    warehouse.initial_warehouse_load(src, f"{work}/w")
    before = {r.cita_id: r for r in warehouse.refresh_warehouse(src, f"{work}/w").collect()}
    known = next(r for r in before.values() if r.doctor_id is not None)
    row = src.cita.where(F.col("id_cita") == known.cita_id).first().asDict()
    log = [(seq, None, *({**row, **change}.values())) for seq, change in
           ((2, {"estado": "Cancelada", "fecha": 20300101}), (1, {"estado": "Atendida"}), (3, {"id_cita": 10**9}))]
    logged = src.with_tables(cambios_citas=spark.createDataFrame(log, src.cambios_citas.schema))
    changed = src.with_tables(cita=warehouse.changed_appointments(logged))
    for _ in range(2):
        after = {r.cita_id: r for r in warehouse.refresh_warehouse(changed, f"{work}/w").collect()}
        assert after.keys() - before.keys() == {10**9}
        assert (after[known.cita_id].estado, after[known.cita_id].fecha_id) == ("cancelada", known.fecha_id)


def test_refresh_joins_only_facts_near_a_changed_appointment(spark):
    """Facts elsewhere get cost and treatment where they are; the result is that of joining all of them."""
    old = spark.createDataFrame(
        [(1, 1, 7, None, 20200101, 3, 10, "agendada", "x", None), (2, 2, 7, None, 20200101, 3, 10, "agendada", None, 30),
         (9001, 3, None, None, None, 3, 10, "completada", "y", None), (9002, 4, 8, None, 20200101, 3, 10, "agendada", "z", None)],
        warehouse.HECHOS_CITAS)
    updates = spark.createDataFrame(
        [(1, 7, "agendada", "x"), (2, 7, "agendada", None), (9001, 8, "cancelada", None)],
        "cita_id long, doctor_id long, estado string, motivo string")
    costs = spark.createDataFrame([(7, 500, 1, 4, 5), (8, 900, 0, None, None)],
                                  "doctor_id long, invoiced long, treatments long, min_treatment long, max_treatment long")
    rows = sorted_rows(warehouse._updated_facts(old, updates, costs).select(
        "cita_id", "doctor_id", "tratamiento_id", "costo", "estado", "motivo", "duracion_min").na.fill("-").na.fill(-1))
    assert rows == [(1, 7, 5, 500, "agendada", "x", -1), (2, 7, 5, 500, "agendada", "-", 30),
                    (9001, -1, -1, 900, "cancelada", "-", -1), (9002, 8, 3, 10, "agendada", "z", -1)]
