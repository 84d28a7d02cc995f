"""Edge cases of the typed-value checks and the day-key and status expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from policlinica.functions import normalize_status, rut_body, strip, ymd_to_date
from policlinica.functions import validators as V
from policlinica.functions.dates import english_month_name


def evaluate(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


def check(spark, expr_fn, accept, reject):
    got = evaluate(spark, expr_fn, list(accept) + list(reject) + [None, ""])
    n = len(accept)
    assert all(v is not None for v in got[:n]), list(zip(accept, got[:n]))
    assert all(v is None for v in got[n:]), list(zip(list(reject) + [None, ""], got[n:]))
    return got


def test_rut(spark):
    # National ID numbers made up for the test (valid and invalid check digits).
    got = check(spark, V.rut_value,
                ["12345678-5", "7654321-6", "1000005-K", "1000005-k", "1000013-0", "01000005-K", " 12345678-5 "],
                ["12345678-4", "12345678", "12.345.678-5", "123456-0", "123456789-2", "1000005-K\n-"])
    assert got[3] == "1000005-K" and got[6] == "12345678-5"


def test_names(spark):
    # 'José' is a name with a decomposed accent: the combining mark is not a letter.
    got = check(spark, V.name_value, ["N\u00fa\u00f1ez", " Ana ", "Zo\u00eb", "Ana\u00a0"],
                ["Ana Mar\u00eda", "O'Neil", "Dr. Ana", "Ana2", "Jose\u0301", "Ana-Luisa"])
    assert got[1] == "Ana"


def test_birth_date(spark):
    got = check(spark, V.birth_date_value, ["2021-9-3", "2021/09-03", "2024-02-29", "1850-01-01", "2200-01-01"],
                ["2023-02-29", "21-09-03", "03/09/2021", " 2021-09-03", "0000-01-01", "2021-009-003",
                 "+12021-09-03", "2021-09-03\n", "\uff12\uff10\uff12\uff11-09-03"])
    assert got[0] == dt.date(2021, 9, 3)


def test_appointment_date(spark):
    check(spark, V.appointment_day_key, ["1900-01-01", "2100/12/31", " 2021-09-03"],
          ["1899-12-31", "2101-01-01", "2023-02-29", "03/09/2021"])
    assert evaluate(spark, V.appointment_day_label, [" 2021-9-3"]) == ["03/09/2021"]
    assert evaluate(spark, V.appointment_day_key, ["2021/9/3"]) == [20210903]


def test_phone(spark):
    # Phone numbers made up for the test.
    got = check(spark, V.phone_value, ["912345678", "+56 9 1234-5678", "9123456789"],
                ["56912345678", "812345678", "91234567", "+54912345678", "+56 8 1234 5678"])
    assert got[1] == "+56912345678"


def test_ids(spark):
    got = check(spark, V.id_value, ["0", "007", " 12 ", "9223372036854775807"],
                ["-1", "+1", "1.0", "abc", "9223372036854775808", "1 2"])
    assert got[:3] == [0, 7, 12]


def test_status(spark):
    got = check(spark, V.status_value, ["ATENDIDA", " no_asistio ", "Pendiente", "cancelada"],
                ["completada", "agendada", "no asistio", "no asisti\u00f3"])
    assert got[:2] == ["atendida", "no_asistio"]


def test_strip_matches_python(spark):
    samples = ["\t a  ", " b\u3000", "c\n", "\x1fd\x1c", "e", " ", "\u200bf", "\u00a0g\u2028"]
    assert evaluate(spark, strip, samples) == [s.strip() for s in samples]


def test_ymd_to_date(spark):
    got = evaluate(spark, ymd_to_date, [20240229, 20230229, 20219999, 0, 2021001, 20211301, None], "int")
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]
    names = evaluate(spark, lambda c: english_month_name(ymd_to_date(c)), [20210915, 20219999], "int")
    assert names == ["September", None]


def test_normalize_status(spark):
    raw = ["Atendida", "ATENDIDA", " atendida", "Pendiente", "Cancelada", "No_Asistio", "Completada", "reagendada",
           "", None, "no asisti\u00f3"]
    assert evaluate(spark, normalize_status, raw) == [
        "completada", "completada", "agendada", "agendada", "cancelada", "no_asistio", "agendada", "agendada",
        "agendada", "agendada", "agendada"]
    custom = evaluate(spark, lambda c: normalize_status(c, {"completada": "completada"}, "agendada"), ["Completada"])
    assert custom == ["completada"]


@pytest.mark.parametrize("rut,body", [(" 12.345.678-5 ", "12345678"), ("01000005-k", "1000005"),
                                      ("1234567", "1234567"), ("123456-0", None), ("abc", None)])
def test_rut_body(spark, rut, body):
    assert evaluate(spark, rut_body, [rut]) == [body]


def test_conform_casts_fills_and_rejects(spark):
    from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

    from policlinica.sources.tables import conform

    target = StructType([StructField("id", LongType()), StructField("born", DateType()),
                         StructField("name", StringType()), StructField("note", StringType())])
    rows = spark.createDataFrame([("1", 20240229, "a"), ("2", 21342134, "b"), ("x", None, "c"), ("4", None, None)],
                                 "id string, born int, name string")
    ok, bad = conform(rows, target, day_columns=("born",))
    assert [tuple(r) for r in ok.orderBy("id").collect()] == [
        (1, dt.date(2024, 2, 29), "a", None), (4, None, None, None)]
    assert sorted((r.name, r.reject_reason) for r in bad.collect()) == [("b", "born"), ("c", "id")]
