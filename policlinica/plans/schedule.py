"""Appointments against the doctors' weekly schedules and the times of booking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policlinica.functions.dates import ymd_to_date
from policlinica.functions.status import normalize_status
from policlinica.operators.cache import stored
from policlinica.operators.keys import rank_in_groups
from policlinica.sources.tables import Source

LAST_DAY = "9999-12-31"
# New places of a doctor that are matched with days together.
PLACES_TOGETHER = 4096


def doctor_schedule_conflicts(src: Source) -> DataFrame:
    """Days on which a doctor has more appointments than their attendance blocks take.

    Cancelled appointments need no room. A day without a block has none, so
    every appointment on it is a conflict.
    """
    booked = (
        src.cita.where(F.col("id_doctor").isNotNull() & (normalize_status("estado") != "cancelada"))
        .select("id_doctor", ymd_to_date("fecha").alias("fecha")).where(F.col("fecha").isNotNull())
        .groupBy("id_doctor", "fecha").agg(F.count("*").alias("appointments"))
        .withColumn("dia_semana", F.weekday("fecha") + 1)
    )
    room = src.horario_doctores.groupBy("id_doctor", "dia_semana").agg(F.sum("cupo").alias("capacity"))
    capacity = F.coalesce("capacity", F.lit(0)).cast("bigint")
    return (
        booked.join(room, ["id_doctor", "dia_semana"], "left")
        .select("id_doctor", "fecha", "appointments", capacity.alias("capacity"))
        .where(F.col("appointments") > F.col("capacity"))
        .withColumn("excess", F.col("appointments") - F.col("capacity"))
    )


def no_show_by_lead_time(src: Source) -> DataFrame:
    """Missed and kept appointments, and minutes lost, by days between booking and visit."""
    visits = src.cita.select("id_cita", ymd_to_date("fecha").alias("_visit"), normalize_status("estado").alias("_status"))
    bookings = src.agenda_citas.select("id_cita", ymd_to_date("fecha_reserva").alias("_booked"), "duracion_min")
    missed = F.col("_status") == "no_asistio"
    return (
        visits.where(F.col("_status").isin("completada", "no_asistio")).join(bookings, "id_cita")
        .where(F.col("_visit").isNotNull() & F.col("_booked").isNotNull())
        .groupBy(F.datediff("_visit", "_booked").alias("lead_days"))
        .agg(F.count_if(~missed).alias("completed"), F.count_if(missed).alias("no_shows"),
             F.coalesce(F.sum(F.when(missed, F.col("duracion_min"))), F.lit(0)).alias("minutes_lost"))
        .select("lead_days", "completed", "no_shows",
                (F.col("no_shows") / (F.col("no_shows") + F.col("completed"))).alias("no_show_rate"), "minutes_lost")
    )


def _weekday(day: Column) -> Column:
    """Place of a day, given in days since 1970, in a week that begins on Monday, from 0."""
    return F.pmod(day + 3, F.lit(7)).cast("int")


def _room_until(week: Column, first: Column, day: Column) -> Column:
    """Room that a weekly schedule has from the day ``first`` to ``day``, both included."""
    days = F.greatest(day - first + 1, F.lit(0))
    rest = F.transform(F.sequence(F.lit(0), F.lit(6)), lambda i: F.when(
        i < days % 7, F.get(week, _weekday(first + i))).otherwise(0))
    return F.floor(days / 7) * _sum(week) + _sum(rest)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b.cast("long"))


def _day_of_place(week: Column, after: Column, place: Column) -> Column:
    """The day on which a weekly schedule that begins after the day ``after`` has its ``place``-th place."""
    weeks = F.floor(F.try_divide(place - 1, _sum(week)))
    left = place - weeks * _sum(week)
    short = F.filter(F.sequence(F.lit(1), F.lit(7)), lambda i: _room_until(week, after + 1, after + i) < left)
    return after + weeks * 7 + F.size(short) + 1


def _last_full_day(movers: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``after``: the doctor's last booked day that has fewer free places up to it than ``place``.

    Both tables are merged by place, in stretches that take the last day of those before them, so
    a doctor with very many appointments is spread over many tasks.
    """
    both = movers.withColumn("_day", F.lit(None).cast("long")).unionByName(
        days.select("id_doctor", F.col("free").alias("place"), F.col("day").alias("_day")), allowMissingColumns=True)
    both = both.withColumn("_stretch", F.floor(F.col("place") / PLACES_TOGETHER))
    earlier = Window.partitionBy("id_doctor").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = both.groupBy("id_doctor", "_stretch").agg(F.max("_day").alias("_last")).withColumn(
        "_before", F.max("_last").over(earlier)).drop("_last")
    inside = Window.partitionBy("id_doctor", "_stretch").orderBy("place", F.asc_nulls_first("_day")).rowsBetween(
        Window.unboundedPreceding, 0)
    return both.withColumn("_near", F.max("_day").over(inside)).join(ends, ["id_doctor", "_stretch"]).where(
        "id_cita IS NOT NULL").withColumn("after", F.greatest("_near", "_before")).drop(
        "_day", "_near", "_before", "_stretch")


def rebook_overbooked_appointments(src: Source, today: str = "2025-07-01") -> DataFrame:
    """A new day for each pending appointment from ``today`` on that its doctor's schedule has no room for.

    A day's places go to appointments that aren't pending, then to pending ones
    by ID. The others move, in order of day and ID, each to the doctor's
    earliest later day with a place left. Nothing is booked day by day: with a
    doctor's free places numbered in order of time, each one who moves takes
    the place behind the last one taken, or the first after the own day if that is later, which is a
    running maximum. ``new_fecha`` is null for doctors without a schedule.
    """
    first = F.datediff(F.lit(today), F.lit("1970-01-01")).cast("long")
    week = src.horario_doctores.groupBy("id_doctor").agg(F.array(*(
        F.coalesce(F.sum(F.when(F.col("dia_semana") == day, F.col("cupo"))), F.lit(0)) for day in range(1, 8))).alias("week"))
    status = normalize_status("estado")
    visits = stored(src.cita.where(F.col("id_doctor").isNotNull() & (status != "cancelada")).select(
        "id_cita", "id_doctor", F.unix_date(ymd_to_date("fecha")).cast("long").alias("day"),
        (status == "agendada").alias("pending")).where(F.col("day") >= first))

    days = visits.groupBy("id_doctor", "day").agg(F.count("*").alias("booked"), F.count_if("pending").alias("pending")).join(
        week, "id_doctor", "left").withColumn("week", F.coalesce("week", F.array_repeat(F.lit(0).cast("long"), 7)))
    days = days.withColumn("room", F.get("week", _weekday(F.col("day")))).withColumn(
        "places", F.greatest(F.col("room") - F.col("booked") + F.col("pending"), F.lit(0))).withColumn(
        "moving", F.greatest(F.col("pending") - F.col("places"), F.lit(0)))
    # One row per doctor and day, so a doctor's rows are bounded by the calendar.
    until = Window.partitionBy("id_doctor").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("free", (_room_until(F.col("week"), first, F.col("day"))
                                    - F.sum(F.least("room", "booked")).over(until)).cast("long")).withColumn(
        "ahead", F.sum("moving").over(until) - F.col("moving")).withColumn(
        "shift", F.max(F.when(F.col("moving") > 0, F.col("free") - F.col("ahead"))).over(until))
    days = stored(days)

    ranked = rank_in_groups(visits.where("pending").drop("pending"), ["id_doctor", "day"], "id_cita", "turn")
    movers = ranked.join(days.where("moving > 0").select("id_doctor", "day", "week", "places", "ahead", "shift"),
                         ["id_doctor", "day"]).where("turn > places").select(
        "id_cita", "id_doctor", "day", "week",
        (F.col("ahead") + F.col("turn") - F.col("places") + F.col("shift")).cast("long").alias("place"))
    placed = _last_full_day(movers, days).join(days.select("id_doctor", F.col("day").alias("after"), "free"),
                                               ["id_doctor", "after"])
    new = _day_of_place(F.col("week"), F.col("after"), F.col("place") - F.col("free"))
    new = F.when(new <= F.unix_date(F.to_date(F.lit(LAST_DAY))), new.cast("int"))
    return placed.select("id_cita", "id_doctor", F.date_from_unix_date(F.col("day").cast("int")).alias("fecha"),
                         F.date_from_unix_date(new).alias("new_fecha"), (new - F.col("day")).cast("int").alias("days_later"))
