"""Patient-centred analyses: visits, gaps, return cohorts, histories, ages and identities.

An appointment belongs to patient p when its consultation record's
``id_paciente`` is p and p is a stored patient. Per-patient work is written
as group aggregates and joins rather than windows over a patient, because a
few patients own a large share of all records: a window would sort such a
patient in a single task, while a group aggregate is combined on the map side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policlinica.functions import normalize_status, rut_body, ymd_to_date
from policlinica.operators.graph import connected_components
from policlinica.operators.keys import dense_ids, max_key
from policlinica.plans import warehouse
from policlinica.sources.tables import Source


def owned_records(src: Source) -> DataFrame:
    """``id_ficha_consulta, id_paciente`` of the consultation records of stored patients."""
    records = src.ficha_consulta.select("id_ficha_consulta", "id_paciente").where(F.col("id_paciente").isNotNull())
    return records.join(src.paciente.select("id_paciente"), "id_paciente", "left_semi")


def patient_appointment_rows(src: Source) -> DataFrame:
    """Appointments that belong to a stored patient, with ``id_paciente`` and the parsed date."""
    return src.cita.join(owned_records(src), "id_ficha_consulta", "inner").select(
        "id_cita", "id_paciente", "fecha", ymd_to_date("fecha").alias("fecha_date"), "id_doctor", "estado",
    )


def patient_visit_counts(src: Source) -> DataFrame:
    """Appointments per patient with the first and last real visit dates."""
    return patient_appointment_rows(src).groupBy("id_paciente").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("fecha_date").alias("first_visit"),
        F.max("fecha_date").alias("last_visit"),
    )


def patient_visit_gaps(src: Source) -> DataFrame:
    """Days since the same patient's previous dated appointment (0 on the same day, NULL first).

    Only the previous *day* matters, so the ordering window runs over the
    distinct (patient, day) pairs, whose number per patient is bounded by the
    calendar. Within a day only the appointment with the smallest ID has a
    gap; the others are 0.
    """
    visits = patient_appointment_rows(src).where(F.col("fecha_date").isNotNull()).select(
        "id_cita", "id_paciente", F.col("fecha_date").alias("fecha"))
    days = visits.groupBy("id_paciente", "fecha").agg(F.min("id_cita").alias("_first_id"))
    by_day = Window.partitionBy("id_paciente").orderBy("fecha")
    days = days.withColumn("_prev", F.lag("fecha").over(by_day))
    return visits.join(days, ["id_paciente", "fecha"]).select(
        "id_cita", "id_paciente", "fecha",
        F.when(F.col("id_cita") == F.col("_first_id"), F.datediff("fecha", "_prev"))
        .otherwise(F.lit(0)).cast("int").alias("days_since_previous"),
    )


def patient_return_cohorts(src: Source) -> DataFrame:
    """Of the patients first seen in a month, how many come back in each later month."""
    months = (
        patient_appointment_rows(src).where(F.col("fecha_date").isNotNull())
        .select("id_paciente", F.trunc("fecha_date", "month").alias("month")).distinct()
    )
    cohorts = months.groupBy("id_paciente").agg(F.min("month").alias("cohort_month"))
    offset = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    return (
        months.join(cohorts, "id_paciente")
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("patients"))
    )


def patient_history(src: Source) -> DataFrame:
    """One row per patient with the ordered list of their appointments.

    Elements are ordered by date (NULL dates last), then appointment ID.
    """
    rows = patient_appointment_rows(src)
    element = F.struct(
        F.col("fecha_date").isNull().alias("_undated"),
        F.col("fecha_date").alias("_fecha"),
        F.col("id_cita").alias("_id"),
        F.col("id_doctor").alias("_doctor"),
        normalize_status("estado").alias("_estado"),
    )
    visits = F.transform(
        F.sort_array(F.collect_list(element)),
        lambda e: F.struct(e["_id"].alias("id_cita"), e["_fecha"].alias("fecha"), e["_doctor"].alias("id_doctor"),
                           e["_estado"].alias("estado")),
    )
    return rows.groupBy("id_paciente").agg(visits.alias("visits"))


def patients_without_appointments(src: Source) -> DataFrame:
    """Stored patients with no appointment through a record and none through their own link."""
    through_record = src.cita.select("id_ficha_consulta").join(
        src.ficha_consulta.select("id_ficha_consulta", "id_paciente"), "id_ficha_consulta"
    ).select("id_paciente").where(F.col("id_paciente").isNotNull()).distinct()
    linked = src.paciente.select("id_paciente", "id_cita").join(
        src.cita.select("id_cita"), "id_cita", "left_semi").select("id_paciente")
    return (
        src.paciente.select("id_paciente", "rut")
        .join(through_record, "id_paciente", "left_anti")
        .join(linked, "id_paciente", "left_anti")
    )


def _age_on(birth: F.Column, as_of: _dt.date) -> F.Column:
    before_birthday = (F.month(birth) > as_of.month) | (
        (F.month(birth) == as_of.month) & (F.dayofmonth(birth) > as_of.day))
    return F.lit(as_of.year) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def patient_age_bands(src: Source, as_of: _dt.date = _dt.date(2025, 12, 31)) -> DataFrame:
    """Patients per age band on ``as_of`` ('unknown' without a birth date or born later)."""
    birth = F.col("fecha_nacimiento")
    age = _age_on(birth, as_of)
    band = (
        F.when(birth.isNull() | (birth > F.lit(as_of)), F.lit("unknown"))
        .when(age < 18, F.lit("0-17"))
        .when(age < 40, F.lit("18-39"))
        .when(age < 65, F.lit("40-64"))
        .otherwise(F.lit("65+"))
    )
    return warehouse.dim_patient(src).groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("patients"))


def phone_key(c: str) -> F.Column:
    """Last nine ASCII digits of a phone, when at least nine remain after dropping the rest."""
    digits = F.regexp_replace(F.col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= 9, F.substring(digits, -9, 9))


def patient_identity_clusters(src: Source) -> DataFrame:
    """Patients that are probably the same person, linked through RUT bodies or phones transitively.

    Patients and shared identifiers form a bipartite graph (patient - RUT body,
    patient - phone), so an identifier held by many patients adds one edge per
    patient instead of one per pair. Components come from star contraction;
    ``cluster_id`` is the smallest patient ID of the component.
    """
    patients = warehouse.dim_patient(src).select("paciente_id", "rut", "telefono")
    links = patients.select("paciente_id", F.concat(F.lit("r:"), rut_body("rut")).alias("ident")).unionByName(
        patients.select("paciente_id", F.concat(F.lit("t:"), phone_key("telefono")).alias("ident"))
    ).where(F.col("ident").isNotNull()).distinct()
    shared = links.groupBy("ident").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("ident")
    # Identifier nodes are numbered above every patient ID, so a component's minimum is a patient.
    ident_ids = dense_ids(shared, "ident", max_key(patients, "paciente_id"), "ident_id")
    edges = links.join(ident_ids, "ident").select(F.col("paciente_id").alias("src"), F.col("ident_id").alias("dst"))
    components = connected_components(edges)
    member = components.join(patients.select(F.col("paciente_id").alias("node")), "node", "left_semi")
    labelled = patients.select("paciente_id").join(
        member.select(F.col("node").alias("paciente_id"), "component"), "paciente_id", "left"
    ).withColumn("cluster_id", F.coalesce("component", "paciente_id")).drop("component")
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("paciente_id", "cluster_id", "cluster_size")
