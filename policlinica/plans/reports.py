"""Warehouse reports over the star schema.

Each report takes the warehouse tables (a dict with ``hechos_citas``,
``dim_tiempo``, ``dim_doctor``, ``dim_paciente``, ``dim_tratamiento``) and
returns a DataFrame; ``register_views`` also exposes the two summary views to
Spark SQL. ``costo`` repeats each doctor's invoice total per appointment, so
revenue figures here are attributed cost, not billed amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policlinica.schemas import FACT_STATUSES
from policlinica.sources.tables import Source
from policlinica.plans import warehouse


def warehouse_from_source(src: Source, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """The warehouse as a refresh would build it from ``src``, without writing it."""
    return {
        "hechos_citas": warehouse.fact_refresh(src) if fact is None else fact,
        "dim_tiempo": warehouse.dim_date(src),
        "dim_doctor": warehouse.dim_doctor(src),
        "dim_paciente": warehouse.dim_patient(src),
        "dim_tratamiento": warehouse.dim_treatment(src),
    }


def appointments_by_status(dw: dict[str, DataFrame]) -> DataFrame:
    """Fact rows per warehouse status."""
    return dw["hechos_citas"].groupBy("estado").agg(F.count(F.lit(1)).alias("cantidad"))


def appointments_by_doctor(dw: dict[str, DataFrame]) -> DataFrame:
    """Fact rows per doctor id; namesakes stay apart, doctors without appointments are absent."""
    counts = dw["hechos_citas"].groupBy("doctor_id").agg(F.count(F.lit(1)).alias("total_citas"))
    return counts.join(dw["dim_doctor"], "doctor_id", "inner").select("nombre", "apellido", "total_citas")


def monthly_revenue(dw: dict[str, DataFrame]) -> DataFrame:
    """Sum of ``costo`` per year and month over all statuses, in date order.

    Facts are summed per day key first, so the join to the date dimension sees
    one row per day instead of one per appointment. Day keys that are not
    real dates form one group with NULL year and month.
    """
    per_day = dw["hechos_citas"].groupBy("fecha_id").agg(F.sum("costo").alias("costo"))
    return (
        per_day.join(dw["dim_tiempo"], "fecha_id", "inner")
        .groupBy("anio", "mes")
        .agg(F.sum("costo").cast("long").alias("ingresos"))
        .orderBy("anio", "mes")
    )


def appointment_summary(dw: dict[str, DataFrame]) -> DataFrame:
    """Appointments per month name, doctor first name and specialty (years and namesakes merge)."""
    per_key = dw["hechos_citas"].groupBy("fecha_id", "doctor_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.join(dw["dim_tiempo"], "fecha_id", "inner")
        .join(dw["dim_doctor"], "doctor_id", "inner")
        .groupBy("nombre_mes", F.col("nombre").alias("doctor"), "especialidad")
        .agg(F.sum("n").cast("long").alias("total_citas"))
    )


def _status_rank(c: str):
    rank = None
    for i, s in enumerate(FACT_STATUSES):
        rank = F.when(F.col(c) == s, i) if rank is None else rank.when(F.col(c) == s, i)
    return rank.otherwise(len(FACT_STATUSES))


def medical_efficiency(dw: dict[str, DataFrame]) -> DataFrame:
    """Per year, month, specialty and status: appointments, cost, completed share and duration.

    ``porcentaje_efectividad`` is the completed cost as a percentage of all
    cost (NULL when that is 0); because the status is a grouping key it is
    always 100.00, 0.00 or NULL. Statuses sort in declaration order. Facts
    are first summed per (day, doctor, status), so the joins to the
    dimensions see one row per such key instead of one per appointment.
    """
    per_key = dw["hechos_citas"].groupBy("fecha_id", "doctor_id", "estado").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("costo").alias("cost"),
        F.sum(F.when(F.col("estado") == "completada", F.col("costo")).otherwise(F.lit(0))).alias("done"),
        F.sum("duracion_min").alias("minutes"),
        F.count("duracion_min").alias("timed"),
    )
    joined = per_key.join(dw["dim_tiempo"], "fecha_id", "inner").join(dw["dim_doctor"], "doctor_id", "inner")
    total = F.sum("cost")
    dec = "decimal(38,0)"
    pct = F.round(
        F.lit(100).cast(dec) * F.sum("done").cast(dec) / F.nullif(total, F.lit(0)).cast(dec), 2
    ).cast("decimal(5,2)")
    return (
        joined.groupBy("anio", "mes", "nombre_mes", "especialidad", "estado")
        .agg(
            F.sum("n").cast("long").alias("total_citas"),
            total.cast("long").alias("ingresos_generados"),
            pct.alias("porcentaje_efectividad"),
            (F.sum("minutes") / F.nullif(F.sum("timed"), F.lit(0))).cast("double").alias("duracion_promedio_min"),
        )
        .orderBy("anio", "mes", "especialidad", _status_rank("estado"))
        .drop("mes")
    )


def newest_appointments(dw: dict[str, DataFrame], offset: int = 0, limit: int = 1000) -> DataFrame:
    """Keys and ``Fecha Cita`` of one page of appointments, by date descending, then appointment ID.

    Chosen on narrow keys: facts joined to the date dimension and semi-joined to the
    doctor and patient keys, then a top-k that keeps ``limit`` rows.
    """
    day = dw["dim_tiempo"].select("fecha_id", F.col("fecha").alias("Fecha Cita"))
    keys = (
        dw["hechos_citas"].select("cita_id", "paciente_id", "doctor_id", "fecha_id")
        .join(day, "fecha_id", "inner")
        .join(dw["dim_doctor"].select("doctor_id"), "doctor_id", "left_semi")
        .join(dw["dim_paciente"].select("paciente_id"), "paciente_id", "left_semi")
    )
    return keys.orderBy(F.col("Fecha Cita").desc(), F.col("cita_id").asc()).offset(offset).limit(limit)


def appointment_detail(dw: dict[str, DataFrame], offset: int = 0, limit: int = 1000,
                       page: DataFrame | None = None) -> DataFrame:
    """Newest appointments with patient, doctor, date and treatment, one page at a time.

    Only the rows of the page (:func:`newest_appointments`, unless it is given) are joined to
    the full fact and to the dimensions' labels, so no more than ``limit`` rows are broadcast.
    """
    page = newest_appointments(dw, offset, limit) if page is None else page
    pat = dw["dim_paciente"].select(
        "paciente_id", F.concat(F.col("nombre"), F.lit(" "), F.col("apellido")).alias("Paciente"),
        F.col("rut").alias("RUT Paciente"),
    )
    doc = dw["dim_doctor"].select(
        "doctor_id", F.concat(F.col("nombre"), F.lit(" "), F.col("apellido")).alias("Doctor"),
        F.col("especialidad").alias("Especialidad"),
    )
    trt = dw["dim_tratamiento"].select("tratamiento_id", F.col("descripcion").alias("Tratamiento"))
    facts = dw["hechos_citas"].select("cita_id", "tratamiento_id", "costo", "estado", "motivo")
    return (
        F.broadcast(page).join(facts, "cita_id", "inner")
        .join(pat, "paciente_id", "inner")
        .join(doc, "doctor_id", "inner")
        .join(trt, "tratamiento_id", "left")
        .select(
            F.col("cita_id").alias("ID Cita"), "Paciente", "RUT Paciente", "Doctor", "Especialidad",
            "Fecha Cita", F.col("costo").alias("Costo"), F.col("estado").alias("Estado"),
            F.col("motivo").alias("Motivo"), "Tratamiento",
        )
        .orderBy(F.col("Fecha Cita").desc(), F.col("ID Cita").asc())
    )


def patient_export(dw: dict[str, DataFrame]) -> DataFrame:
    """Patient dimension with display labels."""
    p = dw["dim_paciente"]
    return p.select(
        p.paciente_id.alias("ID Paciente"), p.rut.alias("RUT"), p.nombre.alias("Nombre"),
        p.apellido.alias("Apellido"), p.fecha_nacimiento.alias("Fecha de Nacimiento"),
        p.direccion.alias("Dirección"), p.telefono.alias("Teléfono"),
    )


def register_views(spark: SparkSession, dw: dict[str, DataFrame]) -> None:
    """Expose the warehouse tables and the two summary views to Spark SQL."""
    for name, df in dw.items():
        df.createOrReplaceTempView(name)
    appointment_summary(dw).createOrReplaceTempView("resumen_citas")
    medical_efficiency(dw).createOrReplaceTempView("resumen_eficiencia_medica")
