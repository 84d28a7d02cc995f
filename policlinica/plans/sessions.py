"""An intake session followed by a warehouse refresh, as the clinic runs them.

Patients are registered first, so bookings typed in the same session may
name them; then the bookings are registered; both sets of accepted rows are
written as one committed version; finally the warehouse is refreshed over the
source with the new rows appended, so the new appointments reach the fact
and the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from policlinica.operators.cache import persist, stored
from policlinica.operators.merge import ensure_insertable
from policlinica.plans import intake, warehouse
from policlinica.sources import store
from policlinica.sources.clinic import Clinic
from policlinica.sources.tables import Source

# Feed entries that were not registered, and why.
REJECTED = StructType([StructField("seq", LongType()), StructField("reject_reason", StringType())])


def with_registrations(src: Source, patients: DataFrame | None = None,
                       appointments: DataFrame | None = None) -> Source:
    """The source with the accepted rows of registration outcomes appended."""
    tables = {}
    if patients is not None:
        tables["persona"] = src.persona.unionByName(intake.new_persona_rows(patients))
        tables["paciente"] = src.paciente.unionByName(intake.new_paciente_rows(patients))
    if appointments is not None:
        tables["ficha_consulta"] = src.ficha_consulta.unionByName(intake.new_ficha_rows(appointments))
        tables["cita"] = src.cita.unionByName(intake.new_cita_rows(appointments))
    return src.with_tables(**tables)


def intake_session_refresh(src: Source, intake_root: str, warehouse_root: str) -> DataFrame:
    """Register both feeds, record the new rows under ``intake_root``, refresh the warehouse.

    The warehouse under ``warehouse_root`` gets a first load from the source
    as it was before the session when it has no committed version yet.
    Returns the refreshed fact.
    """
    patients = persist(intake.register_patients(src))
    after_patients = with_registrations(src, patients=patients)
    appointments = persist(intake.register_appointments(after_patients))
    store.write_version(src.spark, intake_root, {
        "persona": intake.new_persona_rows(patients),
        "paciente": intake.new_paciente_rows(patients),
        "ficha_consulta": intake.new_ficha_rows(appointments),
        "cita": intake.new_cita_rows(appointments),
        "patient_outcomes": patients,
        "appointment_outcomes": appointments,
    })
    if store.current_version(src.spark, warehouse_root) is None:
        warehouse.initial_warehouse_load(src, warehouse_root)
    return warehouse.refresh_warehouse(with_registrations(after_patients, appointments=appointments), warehouse_root)


def _register(clinic: Clinic, feed: str, outcomes: DataFrame, rows: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Store the accepted rows and the rejections of a feed in the clinic, all of them or none."""
    src = clinic.source()
    for name, key in keys.items():
        ensure_insertable(src.table(name), rows[name], key)
    rejected = outcomes.where(F.col("reject_reason").isNotNull()).select("seq", "reject_reason")
    clinic.write(add=rows, replace={f"{feed}_rechazados": rejected})
    return outcomes


def register_patient_feed(clinic: Clinic) -> DataFrame:
    """Register the patient feed in a stored clinic; returns the outcome of every entry."""
    outcomes = stored(intake.register_patients(clinic.source()))
    rows = {"persona": intake.new_persona_rows(outcomes), "paciente": intake.new_paciente_rows(outcomes)}
    return _register(clinic, "lote_pacientes", outcomes, rows, {"persona": "id_persona", "paciente": "id_paciente"})


def register_booking_feed(clinic: Clinic) -> DataFrame:
    """Register the booking feed in a stored clinic; returns the outcome of every entry."""
    outcomes = stored(intake.register_appointments(clinic.source()))
    rows = {"ficha_consulta": intake.new_ficha_rows(outcomes), "cita": intake.new_cita_rows(outcomes)}
    return _register(clinic, "lote_citas", outcomes, rows, {"ficha_consulta": "id_ficha_consulta", "cita": "id_cita"})


def nightly_clinic_update(clinic: Clinic) -> DataFrame:
    """A day's work on one stored clinic, whose warehouse is loaded already; returns the refreshed fact.

    New patients come first, so that bookings may name them; then the bookings, then the
    appointments that changed, and last the refresh. Each step sees what the one before has
    stored, and so does every later job. The same feeds and log again change nothing.
    """
    register_patient_feed(clinic)
    register_booking_feed(clinic)
    clinic.write(replace={"cita": warehouse.changed_appointments(clinic.source())})
    return warehouse.refresh_warehouse(clinic.source(), clinic.root)
