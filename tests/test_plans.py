"""Physical plans stay on the JVM, prune and push down, and never build cartesian products."""

from __future__ import annotations

import pytest

from policlinica import jobs

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")
# Jobs that normalize free text with the Arrow-batched NFC helper, on distinct values only.
USES_NFC = {"top_medications_by_specialty", "treatment_dosage_catalog", "approx_top_reasons"}
PLANNED = [
    "fact_refresh", "fact_initial", "monthly_revenue", "medical_efficiency", "appointment_detail",
    "doctor_invoices_treatments", "register_patients", "register_appointments", "audit_constraints",
    "dangling_references", "patient_visit_gaps", "shared_patients_between_doctors", "doctor_monthly_scorecard",
    "status_mix_by_specialty_month", "busiest_doctor_days", "top_billing_doctors", "patient_history",
    "warehouse_reconciliation", *sorted(USES_NFC),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_row_udfs_and_no_cartesian_products(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert not any(op in plan for op in CARTESIAN)
    assert "BatchEvalPython" not in plan
    if name not in USES_NFC:
        assert "ArrowEvalPython" not in plan


def test_lookup_filter_reaches_the_parquet_scan(spark, data_dir):
    plan = plan_of(jobs.appointment_by_id(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(id_cita), EqualTo(id_cita,0)]" in plan


def test_report_reads_only_the_columns_it_needs(spark, data_dir):
    plan = plan_of(jobs.monthly_revenue(spark, str(data_dir / "sf0.001")))
    cita_scan = [line for line in plan.split("\n") if "cita.parquet" in line and "ReadSchema" in line]
    assert cita_scan and all("motivo" not in line for line in cita_scan)


def test_fact_costs_are_aggregated_per_doctor_before_the_join(spark, data_dir):
    df = jobs.fact_refresh(spark, str(data_dir / "sf0.001"))
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan   # one row per doctor, size checked, broadcast


@pytest.mark.parametrize("name", ["appointments_by_status", "appointments_by_doctor", "appointment_summary"])
def test_counts_read_no_invoices_and_no_treatments(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert "facturas.parquet" not in plan and "tratamientos.parquet" not in plan


def test_audit_shuffles_no_texts(spark, data_dir):
    from policlinica.plans import quality
    from policlinica.sources.tables import Source

    plan = plan_of(quality.audit_constraints(Source(spark, str(data_dir / "sf0.001"))))
    exchanged = [line for line in plan.split("\n") if "Exchange" in line or "Sort " in line]
    assert exchanged and not any("motivo" in line and "_long_" not in line for line in exchanged)


@pytest.mark.parametrize("name", ["doctor_monthly_scorecard", "approx_distinct_patients_by_doctor_month"])
def test_appointments_are_not_joined_to_themselves(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    joins = [line for line in df._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join " in line]
    assert joins and not any("id_cita" in line for line in joins)


def test_distinct_patients_move_as_narrow_rows(spark, data_dir):
    plan = plan_of(jobs.approx_distinct_patients_by_doctor_month(spark, str(data_dir / "sf0.001")))
    assert "bitmap" not in plan and "SortAggregate" not in plan  # 4 KB a patient in small groups


def test_appointments_are_shuffled_once_for_their_facts(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        plan = plan_of(jobs.fact_refresh(spark, str(data_dir / "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(id_ficha_consulta") == 2 and "hashpartitioning(id_doctor" not in plan
