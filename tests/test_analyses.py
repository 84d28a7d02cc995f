"""Jobs without exact SQL: estimates within tolerance, histories and clusters against brute force, the model."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from policlinica.plans import estimates, patients, risk
from policlinica.plans.sql import reference_sql
from policlinica.sources.tables import Source

from clinic_tables import duck_over


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request, spark, data_dir):
    return Source(spark, str(data_dir / request.param))


def test_distinct_patient_estimates_within_five_percent(src):
    exact = {(r[0], r[1], r[2]): r[3] for r in
             duck_over(src.source_dir).execute(reference_sql("distinct_patients_by_doctor_month")).fetchall()}
    est = {(r.id_doctor, r.anio, r.mes): r.patients_est
           for r in estimates.approx_distinct_patients_by_doctor_month(src).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_invoice_quantiles_rank_within_one_percent(src):
    pdf = src.facturas.where("monto IS NOT NULL").join(
        src.doctores.withColumnRenamed("id_doctor", "doctores_id_doctor"), "doctores_id_doctor"
    ).select("especialidad", "monto").toPandas()
    got = {r.especialidad: r for r in estimates.approx_invoice_quantiles_by_specialty(src).collect()}
    groups = pdf.groupby("especialidad", dropna=False)["monto"]
    assert len(got) == groups.ngroups
    for esp, amounts in groups:
        esp = None if isinstance(esp, float) and math.isnan(esp) else esp
        values = sorted(amounts.tolist())
        n = len(values)
        row = got[esp]
        assert row.invoices == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def reason_key(text):
    if text is None:
        return None
    key = unicodedata.normalize("NFC", text).strip().lower()
    return key or None


def test_top_reasons_within_tolerance(src):
    counts = Counter(k for k in (reason_key(r.motivo) for r in src.cita.select("motivo").collect()) if k)
    n = sum(counts.values())
    ranked = counts.most_common()
    c20 = ranked[19][1] if len(ranked) >= 20 else 0
    got = {r.reason: r.count_est for r in estimates.approx_top_reasons(src).collect()}
    assert len(got) <= 20
    assert all(abs(got[k] - counts[k]) <= 0.001 * n for k in got)
    assert all(k in got for k, c in ranked if c > c20 + 0.002 * n)
    assert all(counts[k] >= c20 - 0.002 * n for k in got)


def owned_appointments(src):
    patients_ = {r.id_paciente for r in src.paciente.select("id_paciente").collect()}
    owner = {r.id_ficha_consulta: r.id_paciente for r in src.ficha_consulta.collect()
             if r.id_paciente is not None and r.id_paciente in patients_}
    return [(c, owner[c.id_ficha_consulta]) for c in src.cita.collect() if c.id_ficha_consulta in owner]


def test_patient_history_lists_every_appointment_in_order(src):
    import datetime as dt

    def day(v):
        try:
            return dt.date(v // 10000, v // 100 % 100, v % 100) if v and 10_000_000 <= v <= 99_999_999 else None
        except ValueError:
            return None

    expected = defaultdict(list)
    for c, p in owned_appointments(src):
        expected[p].append((day(c.fecha) is None, day(c.fecha), c.id_cita))
    got = {r.id_paciente: [(v.fecha is None, v.fecha, v.id_cita) for v in r.visits]
           for r in patients.patient_history(src).collect()}
    assert got.keys() == expected.keys()
    assert all(got[p] == sorted(expected[p], key=lambda t: (t[0], t[1] or dt.date.min, t[2])) for p in expected)


def test_identity_clusters_against_union_find(src):
    import re

    rows = src.paciente.join(src.persona, "id_persona").select("id_paciente", "rut", "telefono").collect()
    parent = {r.id_paciente: r.id_paciente for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for r in rows:
        if r.rut is not None:
            body = r.rut.strip().replace(".", "").split("-")[0]
            if re.fullmatch(r"[0-9]{7,8}", body):
                owners["r" + body.lstrip("0")].append(r.id_paciente)
        if r.telefono is not None:
            digits = re.sub(r"[^0-9]", "", r.telefono)
            if len(digits) >= 9:
                owners["t" + digits[-9:]].append(r.id_paciente)
    for ids in owners.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    size = Counter(find(p) for p in parent)
    got = {r.paciente_id: (r.cluster_id, r.cluster_size) for r in patients.patient_identity_clusters(src).collect()}
    assert got == {p: (find(p), size[find(p)]) for p in parent}


def test_no_show_model_scores_pending_and_beats_a_constant_on_held_out_rows(src):
    features = risk.appointment_features(src).persist()
    resolved = features.where(F.col("label").isNotNull())
    train, test = resolved.randomSplit([0.8, 0.2], seed=11)
    model = risk.fit_risk_model(train)
    scored = risk.score(model, test).join(test.select("id_cita", "label"), "id_cita").toPandas()
    base = train.agg(F.avg("label")).first()[0]
    log_loss = -(scored.label * scored.p_no_show.clip(1e-9).map(math.log)
                 + (1 - scored.label) * (1 - scored.p_no_show).clip(1e-9).map(math.log)).mean()
    constant = -(scored.label * math.log(base) + (1 - scored.label) * math.log(1 - base)).mean()
    assert log_loss <= constant * 1.02
    pending = risk.no_show_risk_model(src)
    assert pending.count() == features.where("pending").count()
    assert pending.where((F.col("p_no_show") < 0) | (F.col("p_no_show") > 1)).count() == 0
