"""No-show risk: learn from past appointments the chance that a scheduled patient will not come.

Training rows are past appointments with a resolved outcome (attended, i.e.
'completada', or 'no_asistio'); the rows scored are appointments still
pending. Features are built with group aggregates and joins only:

* the doctor's smoothed no-show rate and the patient's smoothed no-show
  rate and visit count, taken over resolved appointments (a training row's own
  outcome is left out of its patient's and doctor's rates),
* the patient's age on the appointment day, the weekday and the month.

The model is Spark ML logistic regression, trained by distributed gradient
aggregation; it never collects the data on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policlinica.functions import normalize_status, strip, ymd_to_date
from policlinica.operators.cache import persist
from policlinica.plans import warehouse
from policlinica.plans.patients import patient_appointment_rows
from policlinica.sources.tables import Source

# Pseudo-count pulling a small group's rate towards the overall rate.
PRIOR_WEIGHT = 10.0
NUMERIC_FEATURES = ["doctor_rate", "patient_rate", "patient_visits", "age"]


def appointment_features(src: Source) -> DataFrame:
    """One row per patient-owned dated appointment with its outcome label (NULL when pending)."""
    rows = patient_appointment_rows(src).where(F.col("fecha_date").isNotNull() & F.col("id_doctor").isNotNull())
    status = normalize_status("estado")
    pending = F.lower(strip("estado")) == "pendiente"
    label = F.when(status == "no_asistio", 1.0).when(status == "completada", 0.0)
    rows = rows.select("id_cita", "id_paciente", "id_doctor", "fecha_date",
                       F.when(pending, F.lit(None).cast("double")).otherwise(label).alias("label"),
                       pending.alias("pending"))
    resolved = rows.where(F.col("label").isNotNull())
    base = resolved.agg(F.avg("label").alias("p")).first()["p"] or 0.0
    by_doctor = resolved.groupBy("id_doctor").agg(F.sum("label").alias("d_ns"), F.count(F.lit(1)).alias("d_n"))
    by_patient = resolved.groupBy("id_paciente").agg(F.sum("label").alias("p_ns"), F.count(F.lit(1)).alias("p_n"))
    births = warehouse.dim_patient(src).select(F.col("paciente_id").alias("id_paciente"), "fecha_nacimiento")
    own = F.coalesce(F.col("label"), F.lit(0.0))
    mine = F.when(F.col("label").isNotNull(), 1).otherwise(0)
    feats = (
        rows.join(by_doctor, "id_doctor", "left").join(by_patient, "id_paciente", "left").join(births, "id_paciente",
                                                                                             "left")
        .fillna(0, subset=["d_ns", "d_n", "p_ns", "p_n"])
        .select(
            "id_cita", "id_paciente", "id_doctor", "fecha_date", "label", "pending",
            ((F.col("d_ns") - own + PRIOR_WEIGHT * base) / (F.col("d_n") - mine + PRIOR_WEIGHT)).alias("doctor_rate"),
            ((F.col("p_ns") - own + PRIOR_WEIGHT * base) / (F.col("p_n") - mine + PRIOR_WEIGHT)).alias("patient_rate"),
            F.log1p(F.col("p_n") - mine).alias("patient_visits"),
            F.coalesce(F.datediff("fecha_date", "fecha_nacimiento") / 365.25, F.lit(40.0)).alias("age"),
            (F.dayofweek("fecha_date") - 1).cast("double").alias("weekday"),
            (F.month("fecha_date") - 1).cast("double").alias("month"),
        )
    )
    return feats


def risk_pipeline() -> Pipeline:
    encode = OneHotEncoder(inputCols=["weekday", "month"], outputCols=["weekday_vec", "month_vec"])
    assemble = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "weekday_vec", "month_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[encode, assemble, model])


def fit_risk_model(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on resolved appointments."""
    return risk_pipeline().fit(features.where(F.col("label").isNotNull()))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``id_cita, id_paciente, id_doctor, fecha, p_no_show`` for the given feature rows."""
    scored = model.transform(features)
    return scored.select("id_cita", "id_paciente", "id_doctor", F.col("fecha_date").alias("fecha"),
                         vector_to_array("probability")[1].alias("p_no_show"))


def no_show_risk_model(src: Source) -> DataFrame:
    """Chance of a no-show for every pending appointment, from a model fitted on resolved ones.

    Without any resolved appointment there is nothing to learn from, and the
    chance is NULL.
    """
    features = persist(appointment_features(src))
    pending = features.where(F.col("pending"))
    if features.where(F.col("label").isNotNull()).limit(1).count() == 0:
        return pending.select("id_cita", "id_paciente", "id_doctor", F.col("fecha_date").alias("fecha"),
                              F.lit(None).cast("double").alias("p_no_show"))
    return score(fit_risk_model(features), pending)
