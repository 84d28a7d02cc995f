"""A stored clinic: what one job writes, later jobs see. Small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clinic_tables import write_tables
from policlinica import jobs
from policlinica.plans import billing, history, identity, schedule, warehouse
from policlinica.sources import store
from policlinica.sources.clinic import Clinic
from policlinica.sources.tables import Source


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_added_and_replaced_rows_reach_later_readers(spark, work):
    source = write_tables(spark, f"{work}/src", {"cita": [(1, 20240101, "a", "x", 1, 1)]})
    clinic = Clinic(spark, source, f"{work}/clinic")
    cita = clinic.source().cita
    new = spark.createDataFrame([(2, 20240102, "b", "y", 1, 1)], cita.schema)
    clinic.write(add={"cita": new})
    assert rows(Clinic(spark, source, f"{work}/clinic").source().cita) == rows(cita.unionByName(new))
    clinic.write(replace={"cita": new})
    clinic.write(add={"cita": cita})
    assert rows(clinic.source().cita) == rows(new.unionByName(cita))
    assert clinic.source().paciente.count() == 0


# RUTs, names and amounts below are invented.
def test_duplicate_patients_are_merged_once(spark, work):
    source = write_tables(spark, f"{work}/src", {
        "paciente": [(5, "12.345.678-5", None, None, 50), (3, " 12345678-5", None, 30, None), (9, "12345678", "Calle 9", 90, 90),
                     (4, "0999999-k", "", 1, 1), (6, None, "x", None, None), (7, None, "x", None, None), (8, "junk", None, None, None)],
        "ficha_consulta": [(i, "n", None, None, None, None, p) for i, p in enumerate([5, 9, 3, 6, None, 777, 5])],
    })
    clinic = Clinic(spark, source, f"{work}/clinic")
    expected = [(3, " 12345678-5", "Calle 9", 30, 50, 2, 4), (4, "0999999-k", "", 1, 1, 0, 0), (6, None, "x", None, None, 0, 1),
                (7, None, "x", None, None, 0, 0), (8, "junk", None, None, None, 0, 0)]
    assert rows(identity.merge_duplicate_patients(clinic)) == expected
    later = Clinic(spark, source, f"{work}/clinic")
    moved = {r.id_ficha_consulta: r.id_paciente for r in later.source().ficha_consulta.collect()}
    assert moved == {0: 3, 1: 3, 2: 3, 3: 6, 4: None, 5: 777, 6: 3}
    assert rows(later.own_table("pacientes_fusionados", identity.MERGED_PATIENTS)) == [(5, 3), (9, 3)]
    patients = rows(later.source().paciente)
    assert [r[:5] + (0,) + r[6:] for r in expected] == rows(identity.merge_duplicate_patients(later))
    assert rows(later.source().paciente) == patients


def test_mistyped_ruts_equal_a_search_of_all_pairs(spark, work):
    def slips(a: str, b: str) -> bool:
        near = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in "0123456789K-"}
        near |= {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in "0123456789K-"}
        near |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
        return b != a and b in near

    rng = random.Random(5)

    def valid(body: int) -> str:
        total = sum(int(d) * (2 + i % 6) for i, d in enumerate(reversed(str(body))))
        return f"{body}-{'0K987654321'[total % 11]}"

    good = [valid(rng.randrange(1_000_000, 30_000_000)) for _ in range(60)]
    bad = []
    for text in good * 3:
        i = rng.randrange(len(text) - 1)
        bad.append(rng.choice([text[:i] + text[i + 1:], text[:i] + rng.choice("012K") + text[i:], text[:i] + text[i + 1] + text[i] + text[i + 2:]]))
    stored = [(i, t, None, None, None) for i, t in enumerate([*good, good[0], *bad[:90], "", None, "-", "1" * 300])]
    feed = [(i, None, t.lower() + " ", None, None, None, None, None) for i, t in enumerate(bad[90:])] * 2
    source = write_tables(spark, f"{work}/src", {"paciente": stored, "lote_pacientes": feed})
    checked = {t: valid(int(t[:-2])) == t if t[:-2].isdigit() and t[-2] == "-" and 7 <= len(t[:-2]) <= 8 else False for t in [*good, *bad]}
    typed = [("paciente", i, t) for i, t, *_ in stored if t in bad] + [("lote_pacientes", i, t) for i, t in enumerate(bad[90:])]
    owners = [(i, t) for i, t, *_ in stored if checked.get(t)]
    expected = [(s, i, t, o, c) for s, i, t in typed if not checked[t] for o, c in owners if slips(t, c)]
    assert len(expected) > 100
    assert rows(identity.match_mistyped_ruts(Source(spark, source))) == sorted(expected, key=str)


def test_invoices_are_shared_exactly(spark, work):
    visits = [(i, 20240100 + i, None, "Atendida", 1, None) for i in (4, 2, 9)] + [
        (20, 20240201, None, "atendida", 1, None), (21, 20240301, None, "Pendiente", 1, None),
        (22, 20240315, None, "atendida", 2, None), (23, 20240399, None, "atendida", 1, None)]
    bills = [(1, 100, 20240105, "Pagada", 1), (2, 50, 20240106, " ANULADA ", 1), (3, -5, 20240201, None, 1),
             (4, -2, 20240120, "x", 1), (5, 70, 20240310, "x", 1), (6, None, 20240310, "x", 1), (7, 7, 20240301, "x", None)]
    source = write_tables(spark, f"{work}/src", {"cita": visits, "facturas": bills})
    shared, left = billing.allocate_invoices(Source(spark, source))
    assert rows(shared) == sorted([(2, 1, 2024, 1, 33), (4, 1, 2024, 1, 33), (9, 1, 2024, 1, 32), (20, 1, 2024, 2, -5),
                                   (22, 2, 2024, 3, 0)], key=str)
    assert rows(left) == [(1, 2024, 3, 70)]


def test_negative_totals_are_shared_in_whole_pesos(spark, work):
    source = write_tables(spark, f"{work}/src", {
        "cita": [(i * 70_000, 20240101, None, "atendida", 1, None) for i in range(3)], "facturas": [(1, -5, 20240131, None, 1)]})
    shared, _ = billing.allocate_invoices(Source(spark, source))
    assert [r.ingreso for r in shared.orderBy("id_cita").collect()] == [-1, -2, -2]


def test_history_keeps_changes_whatever_the_order_of_the_logs(spark, work):
    base = [(1, 20240101, "a", "x", 1, 1), (2, 20240101, "b", "x", 1, 1)]
    log = [(seq, dt.datetime(2025, 1, 1), *row) for seq, row in {
        10: (1, 20240101, "a", "x", 1, 1), 20: (1, 20240102, "a", "x", 1, 1), 30: (1, 20240101, "a", "x", 1, 1),
        15: (3, None, None, None, None, None), 40: (3, None, None, None, None, None)}.items()]
    source = Source(spark, write_tables(spark, f"{work}/src", {"cita": base}))

    def load(entries, root):
        return rows(history.appointment_versions(source.with_tables(
            cambios_citas=spark.createDataFrame(entries, source.cambios_citas.schema)), f"{work}/{root}").select(
            "id_cita", "version", "from_seq", "to_seq", "fecha"))

    expected = sorted([(1, 1, None, 20, 20240101), (1, 2, 20, 30, 20240102), (1, 3, 30, None, 20240101), (2, 1, None, None, 20240101),
                       (3, 1, 15, None, None)], key=str)
    assert load(log + log[:1], "once") == expected
    load(log[2:], "late")
    assert load(log[:2], "late") == expected
    assert load(log, "late") == expected


@pytest.mark.parametrize("seed", range(2))
def test_rebooking_equals_a_day_by_day_simulation(spark, work, seed):
    rng = random.Random(seed)
    today = dt.date(2025, 7, 1)
    blocks = [(i, rng.randint(1, 4), rng.randint(1, 7), rng.choice([0, 1, 2, 5, None])) for i in range(14)] + [(99, None, 1, 50)]
    visits = [(i, int(f"{today + dt.timedelta(rng.randint(-3, 25)):%Y%m%d}"), None, rng.choice(["Pendiente", None, "Atendida", "cancelada"]),
               rng.choice([1, 1, 1, 2, 3, 4, 5, None]), None) for i in range(400)]
    source = write_tables(spark, f"{work}/src", {"cita": visits, "horario_doctores": blocks})
    room, days, used, moving, expected = Counter(), defaultdict(list), Counter(), [], []
    for _, doctor, weekday, places in blocks:
        room[doctor, weekday] += places or 0
    for i, day, _, status, doctor, _ in visits:
        date = dt.datetime.strptime(str(day), "%Y%m%d").date()
        if doctor and status != "cancelada" and date >= today:
            days[doctor, date].append((status != "Atendida", i))
    for (doctor, date), booked in days.items():
        places = room[doctor, date.isoweekday()]
        used[doctor, date] = min(places, len(booked))
        moving += [(date, i, doctor) for pending, i in sorted(booked)[places:] if pending]
    for date, i, doctor in sorted(moving):
        new = date if any(room[doctor, w] for w in range(1, 8)) else None
        while new and (new == date or used[doctor, new] >= room[doctor, new.isoweekday()]):
            new += dt.timedelta(1)
        used[doctor, new] += 1
        expected.append((i, doctor, date, new, new and (new - date).days))
    assert rows(schedule.rebook_overbooked_appointments(Source(spark, source))) == sorted(expected, key=str)


def test_refresh_of_changes_writes_only_their_years(spark, data_dir, work):
    source, root = str(data_dir / "sf0.001"), f"{work}/clinic"
    clinic = Clinic(spark, source, root)
    before = rows(jobs.refresh_warehouse(spark, source, root))
    cita = clinic.source().cita
    one = cita.where("fecha between 20220101 and 20221231").orderBy("id_cita").limit(1)
    new = spark.createDataFrame([(10**9, 20190105, "new", "Atendida", 1, one.first().id_ficha_consulta)], cita.schema)
    clinic.write(add={"cita": new}, replace={"cita": cita.join(one, "id_cita", "left_anti").unionByName(
        one.withColumn("estado", F.lit("no_asistio")).withColumn("fecha", F.lit(20240101)))})
    after = warehouse.refresh_changed_facts(clinic.source(), root, one.unionByName(new))
    version = store.current_version(spark, root)
    assert sorted(store.partition_values(spark, f"{version}/{warehouse.YEARS}", "anio", "")) == ["2019", "2022"]
    assert len(set(rows(after)) - set(before)) == 2
    assert rows(warehouse.refresh_warehouse(clinic.source(), root)) == rows(after)


def test_changed_invoices_reach_all_appointments_of_the_doctor(spark, data_dir, work):
    source, root = str(data_dir / "sf0.001"), f"{work}/clinic"
    clinic = Clinic(spark, source, root)
    jobs.refresh_warehouse(spark, source, root)
    bill = spark.createDataFrame([(10**9, 1_000, 20240101, "Pagada", 7)], clinic.source().facturas.schema)
    clinic.write(add={"facturas": bill})
    src = clinic.source()
    after = rows(warehouse.refresh_changed_facts(src, root, src.cita.limit(0), bill.select(F.lit(7).alias("id_doctor"))))
    assert after == rows(warehouse.refresh_warehouse(src, root))


def test_nightly_update_is_seen_later_and_changes_nothing_again(spark, data_dir, work):
    source, root = str(data_dir / "sf0.001"), f"{work}/clinic"
    fact = rows(jobs.nightly_clinic_update(spark, source, root))
    counts = {name: Clinic(spark, source, root).source().table(name).count() for name in ("persona", "paciente", "cita")}
    assert counts["paciente"] > Source(spark, source).paciente.count()
    assert rows(jobs.refresh_warehouse(spark, source, root)) == fact
    assert rows(jobs.nightly_clinic_update(spark, source, root)) == fact
    assert {name: Clinic(spark, source, root).source().table(name).count() for name in counts} == counts


def test_repairs_and_durations_last(spark, data_dir, work):
    source, root = str(data_dir / "sf0.001"), f"{work}/clinic"
    jobs.load_visit_durations(spark, source, root)
    repaired = jobs.repair_stale_facts(spark, source, root).count()
    fact = rows(jobs.refresh_warehouse(spark, source, root))
    assert repaired > 0 and sum(r[9] is not None for r in fact) > len(fact) / 2
    assert jobs.repair_stale_facts(spark, source, root).count() == 0
    assert rows(jobs.refresh_warehouse(spark, source, root)) == fact
