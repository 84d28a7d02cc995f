"""Golden tests on a seven-appointment clinic whose results were worked out by hand.

Keys and amounts follow a small seed clinic; names and texts are invented for
the test. Doctor d has these invoices and treatments:
1: 25000, 30000 / 1, 6; 2: 18000, 22000 / 2, 3, 7; 3: 45000, 41000 / 4, 8; 4: 0 / 5.
Appointment i has record i, patient i links to appointment i, medication i
links record i to dosage i. In the "unlinked" variant no record names its
patient; in the "linked" one record i names patient i.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from policlinica.plans import reports, warehouse
from policlinica.sources.tables import Source

from clinic_tables import write_tables

APPOINTMENTS = [  # id, date, doctor, raw status
    (1, 20240501, 1, "Atendida"), (2, 20240502, 1, "Pendiente"), (3, 20240503, 3, "Atendida"),
    (4, 20240504, 4, "Cancelada"), (5, 20240415, 1, "Completada"), (6, 20240610, 2, "Atendida"),
    (7, 20240705, 3, "Completada"),
]
DOCTOR_NAMES = {1: ("Ana", "Rojas", "Cardiología"), 2: ("Luis", "Soto", "Pediatría"),
                3: ("Eva", "Mora", "Dermatología"), 4: ("Iván", "Paz", "Neurología")}


def clinic_tables(linked: bool) -> dict[str, list[tuple]]:
    persona = [(i, f"Paciente{i}", f"Apellido{i}", 19800101 + i, f"9{i:08d}") for i in range(1, 8)]
    persona[1] = (2, "Paciente2", "Apellido2", None, "900000002")  # the seed's unreadable birth date, as NULL
    persona += [(10 + d, n, a, 19700101, f"91{d:07d}") for d, (n, a, _) in DOCTOR_NAMES.items()]
    return {
        "persona": persona,
        "doctores": [(d, esp, 10 + d) for d, (_, _, esp) in DOCTOR_NAMES.items()],
        "paciente": [(i, f"1000000{i}-0", f"Calle {i}", i, i) for i in range(1, 8)],
        "ficha_consulta": [(i, f"Ficha{i}", None, "Paracetamol", None, None, i if linked else None) for i in range(1, 8)],
        "cita": [(i, f, f"motivo {i}", s, d, i) for i, f, d, s in APPOINTMENTS],
        "facturas": [(1, 25000, 20240501, "Pagada", 1), (2, 30000, 20240502, "Pagada", 1),
                     (3, 18000, 20240610, "Pagada", 2), (4, 22000, 20240611, "Pagada", 2),
                     (5, 45000, 20240503, "Pagada", 3), (6, 41000, 20240705, "Pagada", 3),
                     (7, 0, 20240504, "Anulada", 4)],
        "tratamientos": [(t, f"tratamiento {t}", f"med {t}", d)
                         for t, d in [(1, 1), (6, 1), (2, 2), (3, 2), (7, 2), (4, 3), (8, 3), (5, 4)]],
        "tratamiento_medicamento": [(i, "250 mg", "cada 8 horas", t) for i, t in enumerate([1, 2, 4, 5, 6, 7, 8], 1)],
        "medicamentos": [(i, f"Med{i}", 20260101, 20240101, i, i) for i in range(1, 8)],
    }


@pytest.fixture(scope="module")
def clinics(spark, tmp_path_factory):
    out = {}
    for linked in (False, True):
        folder = tmp_path_factory.mktemp("linked" if linked else "unlinked")
        out[linked] = Source(spark, write_tables(spark, folder, clinic_tables(linked)))
    return out


def by_key(df, key="cita_id"):
    return {r[key]: r for r in df.collect()}


def test_refresh_fact_costs_and_treatments(clinics):
    rows = by_key(warehouse.fact_refresh(clinics[False]))
    expected = {1: (55000, 6, "completada"), 2: (55000, 6, "agendada"), 3: (86000, 8, "completada"),
                4: (0, 5, "cancelada"), 5: (55000, 6, "agendada"), 6: (40000, 7, "completada"),
                7: (86000, 8, "agendada")}
    assert {k: (r.costo, r.tratamiento_id, r.estado) for k, r in rows.items()} == expected
    assert all(r.paciente_id is None and r.ficha_id is None for r in rows.values())


def test_initial_fact_needs_linked_patients(clinics):
    assert warehouse.fact_initial(clinics[False]).count() == 0
    rows = by_key(warehouse.fact_initial(clinics[True]))
    expected = {1: (110000, 1), 2: (110000, 1), 3: (172000, 4), 4: (0, 5), 5: (110000, 1), 6: (120000, 2),
                7: (172000, 4)}
    assert {k: (r.costo, r.tratamiento_id) for k, r in rows.items()} == expected
    assert {k: r.ficha_id for k, r in rows.items()} == {k: k for k in rows}


def test_dimensions(clinics):
    src = clinics[False]
    assert warehouse.dim_patient(src).count() == 7
    assert warehouse.dim_doctor(src).count() == 4
    assert warehouse.dim_treatment(src).count() == 8
    assert warehouse.dim_date(src).count() == 7
    assert warehouse.missing_date_keys(src).count() == 7
    assert warehouse.missing_date_keys(src, warehouse.dim_date(src)).count() == 0
    births = {r.paciente_id: r.fecha_nacimiento for r in warehouse.dim_patient(src).collect()}
    assert births[2] is None and births[1] == dt.date(1980, 1, 2)


def test_warehouse_reports(clinics):
    dw = reports.warehouse_from_source(clinics[False])
    assert {r.estado: r.cantidad for r in reports.appointments_by_status(dw).collect()} == {
        "agendada": 3, "completada": 3, "cancelada": 1}
    assert {r.nombre: r.total_citas for r in reports.appointments_by_doctor(dw).collect()} == {
        "Ana": 3, "Luis": 1, "Eva": 2, "Iván": 1}
    assert [tuple(r) for r in reports.monthly_revenue(dw).collect()] == [
        (2024, 4, 55000), (2024, 5, 196000), (2024, 6, 40000), (2024, 7, 86000)]
    summary = reports.appointment_summary(dw).collect()
    assert len(summary) == 6
    assert {(r.nombre_mes, r.doctor): r.total_citas for r in summary}[("May", "Ana")] == 2
    eff = reports.medical_efficiency(dw).collect()
    assert len(eff) == 7
    pct = {(r.nombre_mes, r.especialidad, r.estado): r.porcentaje_efectividad for r in eff}
    assert [v for k, v in pct.items() if k[2] == "completada"] == [Decimal("100.00")] * 3
    assert [v for k, v in pct.items() if k[2] == "agendada"] == [Decimal("0.00")] * 3
    assert pct[("May", "Neurología", "cancelada")] is None
    assert all(r.duracion_promedio_min is None for r in eff)
    # Sorted by year, month number, specialty, then status in declaration order.
    assert [(r.nombre_mes, r.especialidad, r.estado) for r in eff][:4] == [
        ("April", "Cardiología", "agendada"), ("May", "Cardiología", "agendada"),
        ("May", "Cardiología", "completada"), ("May", "Dermatología", "completada")]
    assert reports.appointment_detail(dw).count() == 0


def test_reports_after_linked_first_load(clinics):
    src = clinics[True]
    dw = reports.warehouse_from_source(src, warehouse.fact_initial(src))
    assert [tuple(r) for r in reports.monthly_revenue(dw).collect()] == [
        (2024, 4, 110000), (2024, 5, 392000), (2024, 6, 120000), (2024, 7, 172000)]
    detail = reports.appointment_detail(reports.warehouse_from_source(src))
    assert [r["ID Cita"] for r in detail.collect()] == [7, 6, 4, 3, 2, 1, 5]
    first = detail.first()
    assert first["Paciente"] == "Paciente7 Apellido7" and first["Doctor"] == "Eva Mora"


def test_summary_views_answer_sql(spark, clinics):
    dw = reports.warehouse_from_source(clinics[False])
    reports.register_views(spark, dw)
    assert spark.sql("SELECT sum(total_citas) FROM resumen_citas").first()[0] == 7
    completed = spark.sql(
        "SELECT count(*) FROM resumen_eficiencia_medica WHERE porcentaje_efectividad = 100").first()[0]
    assert completed == 3
    assert spark.sql("SELECT count(*) FROM hechos_citas").first()[0] == 7
