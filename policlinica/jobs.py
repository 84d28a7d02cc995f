"""Every clinic job as a callable taking a Spark session and a source directory.

The source directory holds the exported operational tables and intake feeds
as ``<table>.parquet``. Jobs that write (loads, intake, exports, streams) put
their output into the folder ``root`` if one is given, where later jobs find it, and
otherwise under the session's shared checkpoint directory, in a fresh folder per
run. Each function returns the job's result DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policlinica.operators.cache import stored
from policlinica.plans import (
    billing,
    doctors,
    estimates,
    history,
    identity,
    intake,
    medication,
    operational,
    patients,
    quality,
    reports,
    risk,
    schedule,
    sessions,
    warehouse,
)
from policlinica.session import work_dir
from policlinica.sources import snapshot, store
from policlinica.sources.clinic import Clinic
from policlinica.sources.tables import Source
from policlinica.streaming import jobs as streams


def _run_dir(spark: SparkSession, job: str) -> str:
    return work_dir(spark, job, f"run-{uuid.uuid4().hex[:12]}")


def _clinic(spark: SparkSession, source_dir: str, job: str, root: str | None) -> Clinic:
    """The lasting clinic in the folder ``root``, or one that only this run uses."""
    return Clinic(spark, source_dir, root or _run_dir(spark, job))


def _loaded(clinic: Clinic) -> Clinic:
    """``clinic`` with a warehouse that has been loaded and refreshed at least once."""
    if store.current_version(clinic.spark, clinic.root) is None:
        warehouse.initial_warehouse_load(clinic.source(), clinic.root)
        warehouse.refresh_warehouse(clinic.source(), clinic.root)
    return clinic


def _dw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return reports.warehouse_from_source(Source(spark, source_dir))


# ----------------------------------------------------------------- warehouse loads


def dim_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.dim_patient(Source(spark, source_dir))


def dim_doctor(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.dim_doctor(Source(spark, source_dir))


def dim_treatment(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.dim_treatment(Source(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.dim_date(Source(spark, source_dir))


def missing_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.missing_date_keys(Source(spark, source_dir))


def fact_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.fact_initial(Source(spark, source_dir))


def fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.fact_refresh(Source(spark, source_dir))


def upsert_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Source(spark, source_dir)
    return warehouse.upsert_fact_rows(warehouse.fact_initial(src), warehouse.fact_refresh(src))


def extend_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Source(spark, source_dir)
    return warehouse.extend_date_dimension(warehouse.dim_date(src), src.facturas, "fecha_emision")


def initial_warehouse_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """First load, into the clinic in the folder ``root`` or a new one."""
    clinic = _clinic(spark, source_dir, "warehouse", root)
    return warehouse.initial_warehouse_load(clinic.source(), clinic.root)


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the warehouse of the clinic in ``root``; one that is not there yet is loaded first."""
    clinic = _clinic(spark, source_dir, "warehouse", root)
    if store.current_version(spark, clinic.root) is None:
        warehouse.initial_warehouse_load(clinic.source(), clinic.root)
    return warehouse.refresh_warehouse(clinic.source(), clinic.root)


def refresh_after_source_changes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the change log into the clinic's appointments, then refresh its warehouse from them."""
    clinic = _loaded(_clinic(spark, source_dir, "warehouse", root))
    clinic.write(replace={"cita": warehouse.changed_appointments(clinic.source())})
    return warehouse.refresh_warehouse(clinic.source(), clinic.root)


def refresh_changed_facts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the change log, then refresh only the facts of the appointments it names."""
    clinic = _loaded(_clinic(spark, source_dir, "warehouse", root))
    clinic.write(replace={"cita": warehouse.changed_appointments(clinic.source())})
    src = clinic.source()
    return warehouse.refresh_changed_facts(src, clinic.root, src.cambios_citas)


def repair_stale_facts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Apply the change log, then correct the facts of moved and reassigned appointments."""
    clinic = _clinic(spark, source_dir, "warehouse", root)
    refresh_after_source_changes(spark, source_dir, clinic.root)
    return warehouse.repair_stale_facts(clinic.source(), clinic.root)


def load_visit_durations(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Fill the durations of the clinic's appointment fact and return the averages."""
    clinic = _loaded(_clinic(spark, source_dir, "warehouse", root))
    return warehouse.load_visit_durations(clinic.source(), clinic.root)


def nightly_clinic_update(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Register patients and bookings, merge changed appointments, refresh the warehouse: all in one clinic."""
    return sessions.nightly_clinic_update(_loaded(_clinic(spark, source_dir, "nightly", root)))


def merge_duplicate_patients(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return identity.merge_duplicate_patients(_clinic(spark, source_dir, "merge_patients", root))


def match_mistyped_ruts(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.match_mistyped_ruts(Source(spark, source_dir))


def allocate_invoices_to_appointments(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return billing.allocate_invoices_to_appointments(Source(spark, source_dir), root or _run_dir(spark, "income"))


def invoice_status_by_doctor_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.invoice_status_by_doctor_month(Source(spark, source_dir))


def appointment_versions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Extend the history in the folder ``root`` by the change log; a new folder begins a new history."""
    return history.appointment_versions(Source(spark, source_dir), root or _run_dir(spark, "history"))


def doctor_schedule_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule.doctor_schedule_conflicts(Source(spark, source_dir))


def rebook_overbooked_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule.rebook_overbooked_appointments(Source(spark, source_dir))


def no_show_by_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule.no_show_by_lead_time(Source(spark, source_dir))


def export_fact_by_year(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Export the fact to the folder ``root``, in place of an earlier copy there."""
    src = Source(spark, source_dir)
    return warehouse.export_fact_by_year(warehouse.fact_refresh(src), root or _run_dir(spark, "fact_by_year"))


# ----------------------------------------------------------------- warehouse reports


def _counted(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The warehouse for reports that count appointments: invoices and treatments aren't read."""
    src = Source(spark, source_dir)
    return reports.warehouse_from_source(src, warehouse.fact_keys(src))


def appointments_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.appointments_by_status(_counted(spark, source_dir))


def appointments_by_doctor(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.appointments_by_doctor(_counted(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue(_dw(spark, source_dir))


def appointment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.appointment_summary(_counted(spark, source_dir))


def medical_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.medical_efficiency(_dw(spark, source_dir))


def appointment_detail(spark: SparkSession, source_dir: str, offset: int = 0, limit: int = 1000) -> DataFrame:
    """One page of the newest appointments; only its rows get costs and treatments."""
    src = Source(spark, source_dir)
    page = stored(reports.newest_appointments(_counted(spark, source_dir), offset, limit))
    chosen = src.cita.join(F.broadcast(page.select(F.col("cita_id").alias("id_cita"))), "id_cita", "left_semi")
    dw = reports.warehouse_from_source(src, warehouse.fact_refresh(src.with_tables(cita=chosen)))
    return reports.appointment_detail(dw, page=page)


def patient_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.patient_export(_dw(spark, source_dir))


# ----------------------------------------------------------------- operational reports


def patient_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    return operational.patient_appointments(Source(spark, source_dir))


def prescriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return operational.prescriptions(Source(spark, source_dir))


def doctor_invoices_treatments(spark: SparkSession, source_dir: str) -> DataFrame:
    return operational.doctor_invoices_treatments(Source(spark, source_dir))


def patient_treatments(spark: SparkSession, source_dir: str) -> DataFrame:
    return operational.patient_treatments(Source(spark, source_dir))


def patient_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return operational.patient_directory(Source(spark, source_dir))


def patient_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return operational.patient_profiles(Source(spark, source_dir))


def source_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    return operational.source_statuses(Source(spark, source_dir))


def appointment_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return operational.appointment_by_id(Source(spark, source_dir))


# ----------------------------------------------------------------- intake


def validate_rut(spark: SparkSession, source_dir: str) -> DataFrame:
    return intake.validate_rut(Source(spark, source_dir).lote_pacientes)


def validate_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return intake.validate_names(Source(spark, source_dir).lote_pacientes)


def validate_birth_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return intake.validate_birth_date(Source(spark, source_dir).lote_pacientes)


def validate_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    return intake.validate_phone(Source(spark, source_dir).lote_pacientes)


def validate_appointment_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return intake.validate_appointment_date(Source(spark, source_dir).lote_citas)


def validate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return intake.validate_ids(Source(spark, source_dir).lote_citas)


def validate_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return intake.validate_status(Source(spark, source_dir).lote_citas)


def check_rut_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return intake.check_rut_unique(Source(spark, source_dir))


def check_references_exist(spark: SparkSession, source_dir: str) -> DataFrame:
    return intake.check_references_exist(Source(spark, source_dir))


def assign_person_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return intake.assign_person_ids(Source(spark, source_dir))


def register_patients(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Register the patient feed in the clinic in ``root``, where later jobs find the new patients."""
    return sessions.register_patient_feed(_clinic(spark, source_dir, "register_patients", root))


def register_appointments(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Register the booking feed in the clinic in ``root``, where later jobs find the new appointments."""
    return sessions.register_booking_feed(_clinic(spark, source_dir, "register_appointments", root))


def append_appointments(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The clinic's appointments after the booking feed has been registered."""
    clinic = _clinic(spark, source_dir, "append_appointments", root)
    sessions.register_booking_feed(clinic)
    return clinic.source().cita


def intake_rejection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return intake.intake_rejection_summary(Source(spark, source_dir))


# ----------------------------------------------------------------- data quality


def audit_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_constraints(Source(spark, source_dir))


def dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dangling_references(Source(spark, source_dir))


def appointment_date_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.appointment_date_quality(Source(spark, source_dir))


def medication_expiry_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.medication_expiry_audit(Source(spark, source_dir))


def stored_rut_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.stored_rut_audit(Source(spark, source_dir))


def duplicate_patient_ruts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_patient_ruts(Source(spark, source_dir))


def conform_persona(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Source(spark, source_dir)
    conformed = quality.conform_persona(src.persona)
    root = _run_dir(spark, "conform_persona")
    store.write_version(spark, root, {
        "persona": conformed.where("reject_reason IS NULL").drop("reject_reason"),
        "persona_rejected": conformed.where("reject_reason IS NOT NULL"),
    })
    return conformed


def load_source_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the exported tables into the folder ``root``, in place of an earlier copy there."""
    return quality.load_source_tables(Source(spark, source_dir), root or _run_dir(spark, "source"))


def warehouse_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.warehouse_reconciliation(Source(spark, source_dir))


# ----------------------------------------------------------------- analyses


def normalize_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.normalize_status_rows(Source(spark, source_dir))


def status_mapping_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.status_mapping_counts(Source(spark, source_dir))


def no_show_rate_by_doctor(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.no_show_rate_by_doctor(Source(spark, source_dir))


def status_mix_by_specialty_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.status_mix_by_specialty_month(Source(spark, source_dir))


def doctor_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.doctor_monthly_scorecard(Source(spark, source_dir))


def busiest_doctor_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.busiest_doctor_days(Source(spark, source_dir))


def doctors_without_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.doctors_without_appointments(Source(spark, source_dir))


def shared_patients_between_doctors(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.shared_patients_between_doctors(Source(spark, source_dir))


def invoice_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.invoice_revenue_by_month(Source(spark, source_dir))


def top_billing_doctors(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.top_billing_doctors(Source(spark, source_dir))


def billing_vs_fact_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctors.billing_vs_fact_cost(Source(spark, source_dir))


def patient_visit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return patients.patient_visit_counts(Source(spark, source_dir))


def patient_visit_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return patients.patient_visit_gaps(Source(spark, source_dir))


def patient_return_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return patients.patient_return_cohorts(Source(spark, source_dir))


def patient_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return patients.patient_history(Source(spark, source_dir))


def patients_without_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    return patients.patients_without_appointments(Source(spark, source_dir))


def patient_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return patients.patient_age_bands(Source(spark, source_dir))


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return patients.patient_identity_clusters(Source(spark, source_dir))


def top_medications_by_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    return medication.top_medications_by_specialty(Source(spark, source_dir))


def treatment_dosage_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return medication.treatment_dosage_catalog(Source(spark, source_dir))


def expired_medication_dispensed(spark: SparkSession, source_dir: str) -> DataFrame:
    return medication.expired_medication_dispensed(Source(spark, source_dir))


def approx_distinct_patients_by_doctor_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_distinct_patients_by_doctor_month(Source(spark, source_dir))


def approx_invoice_quantiles_by_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_invoice_quantiles_by_specialty(Source(spark, source_dir))


def approx_top_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_top_reasons(Source(spark, source_dir))


# ----------------------------------------------------------------- streams


def _run_stream(spark: SparkSession, source_dir: str, job: str, feed: str, start) -> str:
    root = _run_dir(spark, job)
    src = Source(spark, source_dir)
    query = start(src, streams.read_stream(spark, source_dir, feed), f"{root}/sink", f"{root}/checkpoint")
    query.awaitTermination()
    return f"{root}/sink"


def stream_register_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    sink = _run_stream(spark, source_dir, "stream_register_patients", "lote_pacientes",
                       streams.start_patient_registration)
    return streams.registered_patients(spark, sink)


def stream_register_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    sink = _run_stream(spark, source_dir, "stream_register_appointments", "lote_citas",
                       streams.start_appointment_registration)
    return streams.registered_appointments(spark, sink)


def stream_daily_intake_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    sink = _run_stream(spark, source_dir, "stream_daily_intake_counts", "lote_citas",
                       streams.start_appointment_registration)
    return streams.daily_intake_counts(spark, sink)


def stream_fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    sink = _run_stream(spark, source_dir, "stream_fact_refresh", "cita", streams.start_fact_maintenance)
    return streams.maintained_fact(spark, sink)


def stream_appointment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    sink = _run_stream(spark, source_dir, "stream_appointment_totals", "cambios_citas", streams.start_total_maintenance)
    return streams.appointment_totals(spark, sink)


# ----------------------------------------------------------------- snapshot and model


def snapshot_operational_database(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Copy the tables to the folder ``root``, in place of an earlier copy there.

    The exported files stand in for the live database here; see ``snapshot.snapshot_database``.
    """
    return snapshot.snapshot_files(spark, source_dir, root or _run_dir(spark, "snapshot"))


def no_show_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.no_show_risk_model(Source(spark, source_dir))


def intake_session_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _run_dir(spark, "intake_session")
    return sessions.intake_session_refresh(Source(spark, source_dir), f"{root}/intake", f"{root}/warehouse")
