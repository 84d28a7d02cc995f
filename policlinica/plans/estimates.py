"""Cheap summaries over the full history: distinct counts, quantiles and frequent reasons.

These use aggregates that are built per partition and merged after the
shuffle, so no group is ever materialized in one task: distinct rows for
patients, and the Greenwald-Khanna summary (``percentile_approx``) for invoice
quantiles. Sketches don't suit distinct patients, as most groups are small: in
a HyperLogLog a dozen patients with a single register collision are already
off by 6%, and a bitmap takes 4 KB for each patient of such a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policlinica.functions import nfc_key
from policlinica.plans.doctors import dated_appointments
from policlinica.plans.patients import owned_records
from policlinica.sources.tables import Source

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_by_doctor_month(src: Source) -> DataFrame:
    """Distinct patients per doctor and month.

    A patient's appointments with a doctor in a month are reduced to one narrow
    row before they are shuffled, and those rows are counted. A task only holds the
    rows of its own share, however many patients a doctor has; the result is exact.
    """
    appts = dated_appointments(src).select("id_ficha_consulta", "id_doctor", "fecha_date").join(
        owned_records(src), "id_ficha_consulta")
    seen = appts.select("id_doctor", F.year("fecha_date").alias("anio"), F.month("fecha_date").alias("mes"),
                        "id_paciente").distinct()
    return seen.groupBy("id_doctor", "anio", "mes").agg(F.count("id_paciente").cast("double").alias("patients_est"))


def approx_invoice_quantiles_by_specialty(src: Source) -> DataFrame:
    """Estimated median and 90th percentile invoice amount per doctor specialty (exact counts)."""
    doctors = src.doctores.select(F.col("id_doctor").alias("doctores_id_doctor"), "especialidad")
    invoices = src.facturas.where(F.col("monto").isNotNull()).select("doctores_id_doctor", "monto").join(
        doctors, "doctores_id_doctor")
    q = F.percentile_approx("monto", [0.5, 0.9], QUANTILE_ACCURACY)
    return invoices.groupBy("especialidad").agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q")).select(
        "especialidad", "invoices", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))


def approx_top_reasons(src: Source, k: int = 20) -> DataFrame:
    """The k most frequent appointment reasons (normalized), with their counts.

    Reasons are counted per raw text first (a map-side combined aggregate),
    only distinct raw texts are normalized, and the top k is a
    ``TakeOrderedAndProject`` over the per-reason totals. The counts are exact,
    which is within any estimate's tolerance.
    """
    raw = src.cita.groupBy("motivo").agg(F.count(F.lit(1)).alias("n"))
    counts = raw.select(nfc_key("motivo").alias("reason"), "n").where(F.col("reason").isNotNull()).groupBy(
        "reason").agg(F.sum("n").cast("double").alias("count_est"))
    return counts.orderBy(F.col("count_est").desc(), F.col("reason")).limit(k)
