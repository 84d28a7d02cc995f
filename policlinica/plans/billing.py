"""What doctors invoiced in a month beside, and shared among, the appointments they completed in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policlinica.functions.dates import ymd_to_date
from policlinica.functions.status import normalize_status
from policlinica.functions.text import strip
from policlinica.operators.cache import stored
from policlinica.operators.keys import rank_in_groups
from policlinica.sources import store
from policlinica.sources.tables import Source

MONTH = ["id_doctor", "anio", "mes"]
# What an invoice's status says about its payment; anything else is 'other'.
PAYMENT_STATUSES = {"pagada": "paid", "pendiente": "pending", "anulada": "voided"}


def payment_status(estado: str) -> Column:
    """'paid', 'pending', 'voided' or 'other', ignoring case and surrounding white space."""
    known = F.create_map(*(F.lit(x) for pair in PAYMENT_STATUSES.items() for x in pair))
    return F.coalesce(F.try_element_at(known, F.lower(strip(estado))), F.lit("other"))


def _by_month(day: str, *columns: Column | str) -> list[Column | str]:
    date = ymd_to_date(day)
    return [F.year(date).alias("anio"), F.month(date).alias("mes"), *columns]


def dated_invoices(src: Source) -> DataFrame:
    """``id_doctor, anio, mes, payment, monto`` of every invoice with a doctor and a real date."""
    return src.facturas.select(*_by_month("fecha_emision", F.col("doctores_id_doctor").alias("id_doctor"),
                                          payment_status("estado").alias("payment"), "monto")).where(
        "id_doctor IS NOT NULL AND anio IS NOT NULL")


def completed_appointments(src: Source) -> DataFrame:
    """``id_cita, id_doctor, anio, mes`` of every completed appointment with a doctor and a real date."""
    return src.cita.where(normalize_status("estado") == "completada").select(
        *_by_month("fecha", "id_cita", "id_doctor")).where("id_doctor IS NOT NULL AND anio IS NOT NULL")


def allocate_invoices(src: Source) -> tuple[DataFrame, DataFrame]:
    """Share what each doctor invoiced in a month among the appointments completed in it.

    Returns ``id_cita, id_doctor, anio, mes, ingreso`` per appointment, and
    ``id_doctor, anio, mes, total`` for months without any. Voided invoices don't
    count. Shares are whole pesos that add up to the month's total, negative ones too:
    each appointment gets the total divided and rounded down, and the rest
    goes out in single pesos, to the smallest IDs first.
    """
    totals = dated_invoices(src).where("payment <> 'voided' AND monto IS NOT NULL").groupBy(*MONTH).agg(
        F.sum("monto").alias("total"))
    visits = stored(completed_appointments(src))
    months = stored(visits.groupBy(*MONTH).agg(F.count("*").alias("visits")).join(totals, MONTH, "full_outer"))
    rest = F.pmod("total", "visits")
    shares = months.where("visits IS NOT NULL").select(
        *MONTH, F.coalesce(rest, F.lit(0)).alias("_rest"),
        F.coalesce(F.expr("(total - pmod(total, visits)) div visits"), F.lit(0)).alias("_share"))
    shared = rank_in_groups(visits, MONTH, "id_cita", "_place").join(shares, MONTH).select(
        "id_cita", *MONTH, (F.col("_share") + (F.col("_place") <= F.col("_rest")).cast("long")).alias("ingreso"))
    return shared, months.where("visits IS NULL").select(*MONTH, "total")


def allocate_invoices_to_appointments(src: Source, root: str) -> DataFrame:
    """Write both results of :func:`allocate_invoices` under ``root`` and return the shares."""
    shared, unallocated = allocate_invoices(src)
    store.write_version(src.spark, root, {"ingresos_citas": shared, "ingresos_sin_cita": unallocated})
    return store.read_current(src.spark, root, "ingresos_citas", shared.schema)


def invoice_status_by_doctor_month(src: Source) -> DataFrame:
    """Invoices paid, pending, voided and other, with their amounts, beside completed appointments."""
    kinds = [*PAYMENT_STATUSES.values(), "other"]

    def amount(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("payment") == kind, F.col("monto"))), F.lit(0)).alias(f"{kind}_amount")

    invoices = dated_invoices(src).groupBy(*MONTH).agg(
        *(F.count_if(F.col("payment") == kind).alias(kind) for kind in kinds), *map(amount, kinds))
    visits = completed_appointments(src).groupBy(*MONTH).agg(F.count("*").alias("completed_appointments"))
    counts = [*kinds, *(f"{kind}_amount" for kind in kinds), "completed_appointments"]
    return invoices.join(visits, MONTH, "full_outer").select(*MONTH, *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
