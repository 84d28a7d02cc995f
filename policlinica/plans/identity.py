"""One patient per national ID number: duplicates merged, and mistyped numbers traced to their owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from policlinica.functions.rut import rut_body
from policlinica.functions.text import strip
from policlinica.functions.validators import rut_value
from policlinica.operators.cache import stored
from policlinica.operators.joins import salted_pair_join
from policlinica.plans.quality import stored_rut_audit
from policlinica.sources.clinic import Clinic
from policlinica.sources.tables import Source

# Which patient was merged into which, over all merges of a clinic.
MERGED_PATIENTS = StructType([StructField("id_fusionado", LongType()), StructField("id_paciente", LongType())])
# Columns that a kept patient takes from a merged one where it has none.
FILLED = ("direccion", "id_cita", "id_persona")


def merged_patients(paciente: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge patients that share a RUT body into the one with the smallest ID.

    Returns the patients left, with ``merged`` (rows merged into each), and the
    map ``id_fusionado, id_paciente`` from merged to kept patients. Groups are
    reduced by aggregates on the map side, so a number typed for a large share
    of the patients is never gathered in one task.
    """
    bodies = stored(paciente.withColumn("_body", rut_body("rut")))
    firsts = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id_paciente"))).alias(c) for c in FILLED]
    groups = stored(bodies.where("_body IS NOT NULL").groupBy("_body").agg(
        F.min("id_paciente").alias("_kept"), F.count("*").alias("_n"), F.min_by("rut", "id_paciente").alias("rut"), *firsts))
    several = groups.where("_n > 1")
    moved = salted_pair_join(bodies.select("_body", F.col("id_paciente").alias("id_fusionado")),
                             several.select("_body", F.col("_kept").alias("id_paciente")), "_body", "id_fusionado")
    alone = bodies.where("_body IS NULL").withColumn("merged", F.lit(0).cast("long"))
    kept = groups.withColumnRenamed("_kept", "id_paciente").withColumn("merged", F.col("_n") - 1)
    columns = [*paciente.columns, "merged"]
    return kept.select(*columns).unionByName(alone.select(*columns)), moved.where("id_fusionado <> id_paciente").select(
        "id_fusionado", "id_paciente")


def merge_duplicate_patients(clinic: Clinic) -> DataFrame:
    """Merge duplicate patients in the stored clinic and move their consultation records.

    Returns the patients left with ``merged`` and ``records``, how many
    consultation records now name them. The merged patient table, the moved
    records and the map of merged patients are stored together. Merging again
    changes no row.
    """
    src = clinic.source()
    patients, moved = merged_patients(src.paciente)
    patients, moved = stored(patients), stored(moved)
    renamed = moved.select(F.col("id_fusionado").alias("id_paciente"), F.col("id_paciente").alias("_kept"))
    records = src.ficha_consulta.join(renamed, "id_paciente", "left").withColumn(
        "id_paciente", F.coalesce("_kept", "id_paciente")).select(*src.ficha_consulta.columns)
    if not moved.isEmpty():
        clinic.write(add={"pacientes_fusionados": moved},
                     replace={"paciente": patients.drop("merged"), "ficha_consulta": records})
    owned = clinic.source().ficha_consulta.groupBy("id_paciente").agg(F.count("*").alias("records"))
    return patients.join(owned, "id_paciente", "left").select(
        "id_paciente", "rut", *FILLED, "merged", F.coalesce("records", F.lit(0)).alias("records"))


# --------------------------------------------------------------------------- mistyped numbers


def _with_one_less(text: Column) -> Column:
    """``text`` itself and what is left of it without one character."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.array_distinct(F.concat(F.array(text), F.transform(
        places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))))


def _one_slip_apart(a: Column, b: Column) -> Column:
    """One character missing, added or replaced, or two neighbours swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    return (F.levenshtein(a, b) == 1) | ((a != b) & swapped)


def match_mistyped_ruts(src: Source) -> DataFrame:
    """Registered patients whose RUT is one slip away from a mistyped one.

    Numbers that are one slip apart share a text that is left when at most one
    character is taken out of each, so these texts are joined on, and the
    distance is checked exactly afterwards. Distinct numbers are compared once;
    only matches are spread to the rows that hold them. Covers stored patients
    and the registration feed, told apart by ``source``.
    """
    typed = src.paciente.select(F.lit("paciente").alias("source"), F.col("id_paciente").alias("source_id"), "rut").unionByName(
        src.lote_pacientes.dropDuplicates(["seq"]).select(F.lit("lote_pacientes").alias("source"),
                                                         F.col("seq").alias("source_id"), "rut"))
    typed = typed.select("source", "source_id", F.regexp_replace(F.upper(strip("rut")), r"\.", "").alias("typed")).where(
        (F.col("typed") != "") & rut_value("typed").isNull())
    owners = stored_rut_audit(src).where("rut_clean IS NOT NULL").select("id_paciente", "rut_clean")
    # A clean number has 9 or 10 characters.
    numbers = typed.where(F.length("typed").between(8, 11)).select("typed").distinct()
    near = numbers.select("typed", F.explode(_with_one_less(F.col("typed"))).alias("_rest")).join(
        owners.select("rut_clean").distinct().select("rut_clean", F.explode(_with_one_less(F.col("rut_clean"))).alias("_rest")),
        "_rest").select("typed", "rut_clean").distinct().where(_one_slip_apart(F.col("typed"), F.col("rut_clean")))
    return typed.join(near, "typed").join(owners, "rut_clean").select("source", "source_id", "typed", "id_paciente", "rut_clean")
