"""Medication analyses: what is given under which treatments, and expiry problems.

Medication names and specialties are compared by a normalized key (Unicode
NFC, stripped, lower-cased). Normalization needs Python, so rows are first
grouped by their raw text on the JVM and only the distinct raw values pass
through the Arrow-batched normalizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policlinica.functions import nfc_key, ymd_to_date
from policlinica.sources.tables import Source


def top_medications_by_specialty(src: Source, k: int = 5) -> DataFrame:
    """The k medications most often given under treatments of each specialty."""
    dose = src.tratamiento_medicamento.select(F.col("id").alias("tratamiento_medicamento_id"),
                                              F.col("tratamientos_id_tratamientos").alias("id_tratamientos"))
    trt = src.tratamientos.select("id_tratamientos", F.col("doctores_id_doctor").alias("id_doctor"))
    doc = src.doctores.select("id_doctor", "especialidad")
    raw = (
        src.medicamentos.select("tratamiento_medicamento_id", "nombre_medicamento")
        .join(dose, "tratamiento_medicamento_id").join(trt, "id_tratamientos").join(doc, "id_doctor")
        .groupBy("especialidad", "nombre_medicamento").agg(F.count(F.lit(1)).alias("n"))
    )
    given = (
        raw.select(nfc_key("especialidad").alias("especialidad_norm"),
                   nfc_key("nombre_medicamento").alias("medicamento_norm"), "n")
        .where(F.col("especialidad_norm").isNotNull() & F.col("medicamento_norm").isNotNull())
        .groupBy("especialidad_norm", "medicamento_norm").agg(F.sum("n").cast("long").alias("given"))
    )
    ranking = Window.partitionBy("especialidad_norm").orderBy(F.col("given").desc(), F.col("medicamento_norm"))
    return given.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k).select(
        "especialidad_norm", "rank", "medicamento_norm", "given")


def treatment_dosage_catalog(src: Source) -> DataFrame:
    """Per treatment: its dosages, the medications given under them and distinct medication names."""
    dose = src.tratamiento_medicamento.select(F.col("id").alias("tratamiento_medicamento_id"),
                                              F.col("tratamientos_id_tratamientos").alias("id_tratamientos"))
    dosages = dose.groupBy("id_tratamientos").agg(F.count(F.lit(1)).alias("dosages"))
    given = src.medicamentos.select("tratamiento_medicamento_id", "nombre_medicamento").join(
        dose, "tratamiento_medicamento_id")
    raw = given.groupBy("id_tratamientos", "nombre_medicamento").agg(F.count(F.lit(1)).alias("n"))
    per_treatment = raw.select("id_tratamientos", "n", nfc_key("nombre_medicamento").alias("name")).groupBy(
        "id_tratamientos").agg(F.sum("n").alias("dispensations"), F.count_distinct("name").alias("distinct_medications"))
    zero = F.lit(0).cast("long")
    return (
        src.tratamientos.select("id_tratamientos", "descripcion")
        .join(dosages, "id_tratamientos", "left").join(per_treatment, "id_tratamientos", "left")
        .select("id_tratamientos", "descripcion",
                *[F.coalesce(c, zero).cast("long").alias(c) for c in ["dosages", "dispensations",
                                                                    "distinct_medications"]])
    )


def expired_medication_dispensed(src: Source) -> DataFrame:
    """Medications recorded for an appointment that took place after their expiry date."""
    meds = src.medicamentos.select(
        "id_medicamento", F.col("ficha_consulta_id_ficha_consulta").alias("id_ficha_consulta"),
        ymd_to_date("fecha_caducidad").alias("fecha_caducidad"),
    ).where(F.col("fecha_caducidad").isNotNull() & F.col("id_ficha_consulta").isNotNull())
    visits = src.cita.select("id_cita", "id_ficha_consulta", ymd_to_date("fecha").alias("fecha_cita")).where(
        F.col("fecha_cita").isNotNull() & F.col("id_ficha_consulta").isNotNull())
    return (
        meds.join(visits, "id_ficha_consulta")
        .where(F.col("fecha_cita") > F.col("fecha_caducidad"))
        .select("id_medicamento", "id_cita", "fecha_cita", "fecha_caducidad",
                F.datediff("fecha_cita", "fecha_caducidad").cast("int").alias("days_past_expiry"))
    )
