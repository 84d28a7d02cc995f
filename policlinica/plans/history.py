"""Every state that appointments have had, kept as their change logs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from policlinica.operators.cache import stored
from policlinica.schemas import CITA
from policlinica.sources import store
from policlinica.sources.tables import Source

STATE = [f.name for f in CITA.fields if f.name != "id_cita"]
# All entries stay, also those that changed nothing, so that a late one can be put between them.
STATES = StructType([*CITA.fields, StructField("from_seq", LongType()), StructField("changed_at", TimestampType()),
                     StructField("is_change", BooleanType())])


def _known_states(src: Source, root: str) -> DataFrame:
    if store.current_version(src.spark, root) is not None:
        return store.read_current(src.spark, root, "estados_citas", STATES).drop("is_change")
    return src.cita.withColumn("from_seq", F.lit(None).cast("long")).withColumn("changed_at", F.lit(None).cast("timestamp"))


def appointment_versions(src: Source, root: str) -> DataFrame:
    """Extend the stored history under ``root`` by the change log, and return all versions.

    The first load begins with the appointments as they are. A log entry is a
    new version if it differs from the state before it, in the order of ``seq``; entries
    that are known already add nothing. Appointments that the log doesn't name
    keep their states without being compared again.
    """
    log = stored(src.cambios_citas.dropDuplicates(["id_cita", "seq"]).select(
        "id_cita", *STATE, F.col("seq").alias("from_seq"), F.col("recibido").alias("changed_at")))
    known = _known_states(src, root)
    named = log.select("id_cita").distinct()
    touched = known.join(named, "id_cita", "left_semi")
    new = log.join(touched.select("id_cita", "from_seq"), ["id_cita", "from_seq"], "left_anti").select(*touched.columns)

    order = Window.partitionBy("id_cita").orderBy(F.asc_nulls_first("from_seq"))
    state = F.struct(*STATE)
    compared = touched.unionByName(new).withColumn("is_change", ~state.eqNullSafe(F.lag(state).over(order)))
    still = known.join(named, "id_cita", "left_anti")
    if store.current_version(src.spark, root) is not None:
        still = store.read_current(src.spark, root, "estados_citas", STATES).join(named, "id_cita", "left_anti")
    else:
        still = still.withColumn("is_change", F.lit(True))
    store.write_version(src.spark, root, {"estados_citas": compared.unionByName(still)})

    changes = store.read_current(src.spark, root, "estados_citas", STATES).where("is_change")
    return changes.select(
        "id_cita", F.row_number().over(order).alias("version"), "from_seq", F.lead("from_seq").over(order).alias("to_seq"),
        "changed_at", *STATE)
