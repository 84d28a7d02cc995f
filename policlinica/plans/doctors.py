"""Doctor-centred analyses: workload, outcomes, billing and shared care.

One doctor holds a large share of all appointments, so every per-doctor
figure is a group aggregate (combined on the map side before the shuffle)
and every join to per-doctor results joins one row per doctor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policlinica.functions import normalize_status, strip, ymd_to_date
from policlinica.operators.cooccurrence import pair_cooccurrence
from policlinica.plans import warehouse
from policlinica.plans.patients import owned_records, patient_appointment_rows
from policlinica.schemas import FACT_STATUSES
from policlinica.sources.tables import Source


def dated_appointments(src: Source) -> DataFrame:
    d = ymd_to_date("fecha")
    return src.cita.where(F.col("id_doctor").isNotNull() & d.isNotNull()).withColumn("fecha_date", d)


def normalize_status_rows(src: Source) -> DataFrame:
    """Every appointment with its raw status and the warehouse status it maps to."""
    return src.cita.select("id_cita", "estado", normalize_status("estado").alias("estado_dw"))


def status_mapping_counts(src: Source) -> DataFrame:
    """Each raw status spelling, its warehouse status and how many appointments carry it."""
    return src.cita.groupBy("estado").agg(F.count(F.lit(1)).alias("appointments")).select(
        "estado", normalize_status("estado").alias("estado_dw"), "appointments")


def no_show_rate_by_doctor(src: Source) -> DataFrame:
    """Per doctor: appointments, completed, no-shows, cancellations and the two rates."""
    s = normalize_status("estado")
    counts = src.cita.where(F.col("id_doctor").isNotNull()).groupBy("id_doctor").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(s == "completada").alias("completed"),
        F.count_if(s == "no_asistio").alias("no_shows"),
        F.count_if(s == "cancelada").alias("cancelled"),
    )
    return counts.select(
        "*", (F.col("no_shows") / F.col("appointments")).cast("double").alias("no_show_rate"),
        (F.col("cancelled") / F.col("appointments")).cast("double").alias("cancel_rate"),
    )


def status_mix_by_specialty_month(src: Source) -> DataFrame:
    """Appointment counts per warehouse status, pivoted, per specialty, year and month."""
    doctors = src.doctores.select("id_doctor", "especialidad")
    rows = dated_appointments(src).join(doctors, "id_doctor", "inner").select(
        "especialidad", F.year("fecha_date").alias("anio"), F.month("fecha_date").alias("mes"),
        normalize_status("estado").alias("estado_dw"))
    pivot = rows.groupBy("especialidad", "anio", "mes").pivot("estado_dw", list(FACT_STATUSES)).agg(
        F.count(F.lit(1))).fillna(0, subset=list(FACT_STATUSES))
    total = sum((F.col(s) for s in FACT_STATUSES[1:]), F.col(FACT_STATUSES[0]))
    return pivot.select("especialidad", "anio", "mes", *[F.col(s).cast("long") for s in FACT_STATUSES],
                        total.cast("long").alias("total"))


def doctor_monthly_scorecard(src: Source) -> DataFrame:
    """Per doctor and month: appointments by outcome, distinct patients and amounts invoiced."""
    appts = dated_appointments(src).select(
        "id_ficha_consulta", "id_doctor", F.year("fecha_date").alias("anio"), F.month("fecha_date").alias("mes"),
        normalize_status("estado").alias("s"))
    appts = appts.join(owned_records(src), "id_ficha_consulta", "left")
    keys = ["id_doctor", "anio", "mes"]
    counts = appts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("s") == "completada").alias("completed"),
        F.count_if(F.col("s") == "no_asistio").alias("no_shows"),
        F.count_if(F.col("s") == "cancelada").alias("cancelled"),
    )
    patients = appts.where(F.col("id_paciente").isNotNull()).select(*keys, "id_paciente").distinct().groupBy(
        *keys).agg(F.count(F.lit(1)).alias("patients"))
    issued = ymd_to_date("fecha_emision")
    invoices = src.facturas.where(F.col("doctores_id_doctor").isNotNull() & issued.isNotNull()).groupBy(
        F.col("doctores_id_doctor").alias("id_doctor"), F.year(issued).alias("anio"), F.month(issued).alias("mes")
    ).agg(F.coalesce(F.sum("monto"), F.lit(0)).alias("invoiced"))
    zero = F.lit(0).cast("long")
    return (
        counts.join(patients, keys, "left").join(invoices, keys, "full_outer")
        .select(*keys, *[F.coalesce(c, zero).cast("long").alias(c) for c in
                         ["appointments", "completed", "no_shows", "cancelled", "patients", "invoiced"]])
    )


def busiest_doctor_days(src: Source, k: int = 20) -> DataFrame:
    """The k doctor-days with the most appointments (ties by doctor, then day)."""
    per_day = dated_appointments(src).groupBy("id_doctor", F.col("fecha_date").alias("fecha")).agg(
        F.count(F.lit(1)).alias("appointments"))
    order = [F.col("appointments").desc(), F.col("id_doctor").asc(), F.col("fecha").asc()]
    top = per_day.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "id_doctor", "fecha",
                      "appointments")


def doctors_without_appointments(src: Source) -> DataFrame:
    """Doctors with no appointment, with how many invoices and treatments they still have."""
    booked = src.cita.select("id_doctor").where(F.col("id_doctor").isNotNull()).distinct()
    invoices = src.facturas.groupBy(F.col("doctores_id_doctor").alias("id_doctor")).agg(
        F.count(F.lit(1)).alias("invoices"))
    treatments = src.tratamientos.groupBy(F.col("doctores_id_doctor").alias("id_doctor")).agg(
        F.count(F.lit(1)).alias("treatments"))
    return (
        src.doctores.select("id_doctor", "especialidad").join(booked, "id_doctor", "left_anti")
        .join(invoices, "id_doctor", "left").join(treatments, "id_doctor", "left")
        .select("id_doctor", "especialidad", F.coalesce("invoices", F.lit(0)).alias("invoices"),
                F.coalesce("treatments", F.lit(0)).alias("treatments"))
    )


def shared_patients_between_doctors(src: Source) -> DataFrame:
    """Pairs of doctors who saw the same patients, with the number of patients they share."""
    incidence = patient_appointment_rows(src).where(F.col("id_doctor").isNotNull()).select(
        "id_paciente", "id_doctor")
    pairs = pair_cooccurrence(incidence, "id_paciente", "id_doctor")
    return pairs.select(F.col("item_a").alias("doctor_a"), F.col("item_b").alias("doctor_b"),
                        F.col("groups").alias("shared_patients"))


def invoice_revenue_by_month(src: Source) -> DataFrame:
    """Billed amounts per issue month and normalized invoice status (credit notes subtract)."""
    issued = ymd_to_date("fecha_emision")
    return (
        src.facturas.where(issued.isNotNull())
        .groupBy(F.year(issued).alias("anio"), F.month(issued).alias("mes"),
                 F.lower(strip("estado")).alias("estado_norm"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("monto").cast("long").alias("monto_total"))
    )


def top_billing_doctors(src: Source, k: int = 10) -> DataFrame:
    """The k doctors with the largest billed total per year (ties by doctor ID)."""
    issued = ymd_to_date("fecha_emision")
    totals = src.facturas.where(F.col("doctores_id_doctor").isNotNull() & issued.isNotNull()).groupBy(
        F.year(issued).alias("anio"), F.col("doctores_id_doctor").alias("doctor_id")
    ).agg(F.coalesce(F.sum("monto"), F.lit(0)).cast("long").alias("monto_total"))
    by_year = Window.partitionBy("anio").orderBy(F.col("monto_total").desc(), F.col("doctor_id").asc())
    top = totals.withColumn("rank", F.row_number().over(by_year)).where(F.col("rank") <= k)
    return top.join(warehouse.dim_doctor(src), "doctor_id", "left").select(
        "anio", "rank", "doctor_id", "nombre", "apellido", "especialidad", "monto_total")


def billing_vs_fact_cost(src: Source) -> DataFrame:
    """Per doctor: invoiced total against the cost the refresh fact attributes to its appointments.

    The fact repeats the doctor's invoice total on every appointment, so
    ``fact_cost`` equals ``invoiced`` times ``appointments``.
    """
    invoiced = src.facturas.groupBy(F.col("doctores_id_doctor").alias("doctor_id")).agg(
        F.coalesce(F.sum("monto"), F.lit(0)).alias("invoiced"))
    facts = warehouse.fact_refresh(src).groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("appointments"), F.sum("costo").alias("fact_cost"))
    zero = F.lit(0).cast("long")
    return (
        src.doctores.select(F.col("id_doctor").alias("doctor_id"))
        .join(invoiced, "doctor_id", "left").join(facts, "doctor_id", "left")
        .select("doctor_id", *[F.coalesce(c, zero).cast("long").alias(c)
                               for c in ["invoiced", "appointments", "fact_cost"]])
    )
