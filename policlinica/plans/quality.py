"""Data-quality jobs: declared constraints, dangling references, bad dates and IDs.

Parquet enforces no keys, references or lengths, so the constraints the
operational schema declares are checked here as jobs over whole tables: key
checks are group counts, references are looked up in bitmaps of the parent
keys, lengths are conditional counts within one scan per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policlinica.functions import rut_body, strip, ymd_to_date
from policlinica.functions.rut import rut_check_ok
from policlinica.operators.cache import persist
from policlinica.operators.keysets import key_sets, with_membership
from policlinica.schemas import MAX_LENGTHS, PERSONA_CONFORMED, PRIMARY_KEYS, REFERENCES, SOURCE_SCHEMAS
from policlinica.sources import store
from policlinica.sources.tables import Source, conform


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _parent_keys(tables: dict[str, DataFrame], references: list) -> dict[str, DataFrame]:
    """Bitmaps of the keys that the references point at, by parent table."""
    return key_sets({r.parent: (tables[r.parent], r.parent_key) for r in references})


def _total(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _table_audit(name: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """One pass over a table: key, reference and length violations as one row of counts.

    References are looked up in bitmaps of the parents' keys; the table is then
    grouped once by its key, and the group counts fold into the final row.
    """
    key = PRIMARY_KEYS[name]
    limits = MAX_LENGTHS.get(name, {})
    refs = [r for r in REFERENCES if r.table == name and r.declared]
    # Only whether a text is too long is shuffled, not the text.
    rows = df.select(*{key, *(r.column for r in refs)}, *((F.length(c) > limit).alias(f"_long_{c}") for c, limit in limits.items()))
    for i, ref in enumerate(refs):
        rows = with_membership(rows, ref.column, parents[ref.parent], f"_fk{i}")
    metrics = [F.count(F.lit(1)).alias("n")]
    metrics += [F.count_if(f"_long_{c}").alias(f"len_{c}") for c in limits]
    metrics += [F.count_if(F.col(r.column).isNotNull() & F.col(f"_fk{i}").isNull()).alias(f"fk_{i}")
                for i, r in enumerate(refs)]
    per_key = rows.groupBy(key).agg(*metrics)
    summary = per_key.agg(
        _total(F.when(F.col(key).isNull(), F.col("n"))).alias("pk_null"),
        _total(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))).alias("pk_duplicate"),
        *[_total(f"len_{c}").alias(f"len_{c}") for c in limits],
        *[_total(f"fk_{i}").alias(f"fk_{i}") for i in range(len(refs))],
    )
    checks = [(key, "pk_null", "pk_null"), (key, "pk_duplicate", "pk_duplicate")]
    checks += [(r.column, "fk", f"fk_{i}") for i, r in enumerate(refs)]
    checks += [(c, "length", f"len_{c}") for c in limits]
    pairs = F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(metric).alias("violations"))
        for col, rule, metric in checks
    ])
    return summary.select(F.lit(name).alias("table_name"), F.explode(pairs).alias("c")).select(
        "table_name", "c.column_name", "c.rule", "c.violations")


def audit_constraints(src: Source) -> DataFrame:
    """Violations of every declared key, reference and length rule, zero counts included.

    ``pk_null`` / ``pk_duplicate`` count rows with a NULL key or a key held by
    several rows; ``fk`` counts non-NULL references to no parent row; ``length``
    counts values longer than the declared size. The consultation record's
    patient has no declared reference and is not checked.
    """
    tables = src.operational()
    parents = _parent_keys(tables, [r for r in REFERENCES if r.declared])
    return _union([_table_audit(name, df, parents) for name, df in tables.items()])


def dangling_references(src: Source) -> DataFrame:
    """Every row whose reference names a row that does not exist, for repair.

    Covers the declared references plus the consultation record's patient,
    which the warehouse loads rely on.
    """
    tables = src.operational()
    parents, parts = _parent_keys(tables, REFERENCES), []
    for ref in REFERENCES:
        key = PRIMARY_KEYS[ref.table]
        rows = tables[ref.table].select(*{key, ref.column}).where(F.col(ref.column).isNotNull())
        bad = with_membership(rows, ref.column, parents[ref.parent], "_known").where("_known IS NULL")
        parts.append(bad.select(F.lit(ref.table).alias("table_name"), F.lit(ref.column).alias("column_name"),
                                F.col(key).cast("long").alias("row_id"), F.col(ref.column).cast("long").alias(
                                    "ref_value")))
    return _union(parts)


def day_key_problem(c: str) -> F.Column:
    """'missing', 'not_eight_digits' or 'not_a_date' for a bad ``yyyyMMdd`` key, NULL when fine."""
    col = F.col(c)
    return (
        F.when(col.isNull(), F.lit("missing"))
        .when(~col.between(10_000_000, 99_999_999), F.lit("not_eight_digits"))
        .when(ymd_to_date(col).isNull(), F.lit("not_a_date"))
    )


def appointment_date_quality(src: Source) -> DataFrame:
    """Appointments whose day key is missing, not eight digits, or not a calendar date."""
    return (
        src.cita.select("id_cita", "fecha", day_key_problem("fecha").alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def medication_expiry_audit(src: Source) -> DataFrame:
    """Medication rows whose manufacture or expiry dates are missing, malformed or inconsistent."""
    made, expires = ymd_to_date("fecha_elaboracion"), ymd_to_date("fecha_caducidad")
    problem = (
        F.when(F.col("fecha_elaboracion").isNull() | F.col("fecha_caducidad").isNull(), F.lit("missing_date"))
        .when(made.isNull(), F.lit("bad_manufacture"))
        .when(expires.isNull(), F.lit("bad_expiry"))
        .when(expires < made, F.lit("expiry_before_manufacture"))
    )
    return (
        src.medicamentos.select("id_medicamento", "fecha_elaboracion", "fecha_caducidad", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def stored_rut_audit(src: Source) -> DataFrame:
    """Classify each stored RUT against the intake rule and recover a clean form where possible."""
    v = F.upper(strip("rut"))
    undotted = F.regexp_replace(v, r"\.", "")
    status = (
        F.when(v.isNull() | (v == ""), F.lit("missing"))
        .when(rut_check_ok(v), F.lit("valid"))
        .when(rut_check_ok(undotted), F.lit("dotted"))
        .when(undotted.rlike(r"\A[0-9]{7,8}-[0-9K]\z"), F.lit("bad_check_digit"))
        .when(v.rlike(r"\A[0-9]{7,8}\z"), F.lit("no_check_digit"))
        .otherwise(F.lit("bad_shape"))
    )
    return src.paciente.select(
        "id_paciente", "rut", status.alias("status"),
    ).withColumn("rut_clean", F.when(F.col("status").isin("valid", "dotted"),
                                     F.regexp_replace(F.upper(strip("rut")), r"\.", "")))


def duplicate_patient_ruts(src: Source) -> DataFrame:
    """RUT bodies held by more than one stored patient, with the patient IDs ascending."""
    bodies = src.paciente.select("id_paciente", rut_body("rut").alias("rut_body")).where(
        F.col("rut_body").isNotNull())
    return (
        bodies.groupBy("rut_body")
        .agg(F.count(F.lit(1)).alias("patients"), F.array_sort(F.collect_list("id_paciente")).alias("id_pacientes"))
        .where(F.col("patients") >= 2)
    )


def conform_persona(persona: DataFrame) -> DataFrame:
    """persona with its birth number as a date; rows whose number is not a date are marked rejected.

    Returns every row, accepted and rejected, with ``reject_reason``; rejected
    rows carry a NULL birth date.
    """
    accepted, rejected = conform(persona, PERSONA_CONFORMED, day_columns=("fecha_nacimiento",))
    return accepted.withColumn("reject_reason", F.lit(None).cast("string")).unionByName(rejected)


def load_source_tables(src: Source, root: str) -> DataFrame:
    """Read the nine exported tables with declared schemas, conform them, write them as one version.

    Only persona can lose rows (birth numbers that are not dates go to
    ``persona_rejected``); every other table is written unchanged. Returns per
    table ``rows_read``, ``rows_written`` and ``rows_rejected``, counted from
    the written files.
    """
    spark = src.spark
    tables = src.operational()
    persona = persist(conform_persona(tables["persona"]))
    out = dict(tables)
    out["persona"] = persona.where(F.col("reject_reason").isNull()).select(
        *[F.col(f.name).cast(f.dataType) for f in PERSONA_CONFORMED.fields])
    out["persona_rejected"] = persona.where(F.col("reject_reason").isNotNull())
    version = store.write_version(spark, root, out)
    read = _union([tables[name].agg(F.count(F.lit(1)).alias("rows_read")).select(
        F.lit(name).alias("table_name"), "rows_read") for name in SOURCE_SCHEMAS])
    written = _union([spark.read.parquet(f"{version}/{name}").agg(F.count(F.lit(1)).alias("rows_written")).select(
        F.lit(name).alias("table_name"), "rows_written") for name in SOURCE_SCHEMAS])
    rejected = spark.read.schema(persona.schema).parquet(f"{version}/persona_rejected").agg(
        F.count(F.lit(1)).alias("rows_rejected")).withColumn("table_name", F.lit("persona"))
    return read.join(written, "table_name").join(rejected, "table_name", "left").withColumn(
        "rows_rejected", F.coalesce("rows_rejected", F.lit(0))).select(
        "table_name", "rows_read", "rows_written", "rows_rejected")
