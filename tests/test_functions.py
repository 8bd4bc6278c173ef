import datetime

from pyspark.sql import functions as F

from caudal.functions.dates import month_step
from caudal.functions.numbers import format_local, parse_local_number
from caudal.functions.text import clean_text, word_tokens
from caudal.functions.vectors import cosine


def test_local_numbers(spark):
    cases = {
        "3.600.000": (3600000.0, "ok"), "0,5": (0.5, "ok"), "1.234,56": (1234.56, "ok"), "1 000": (1000.0, "ok"),
        "0.5": (5.0, "ok"), "0,125": (None, "not_numeric"), "1 000,5": (None, "not_numeric"),
        "abc": (None, "not_numeric"), "": (None, "missing"), "   ": (None, "missing"), None: (None, "missing"),
        "-150": (-150.0, "ok"), "1e3": (1000.0, "ok"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: (r.p.value, r.p.status) for r in df.select("raw", parse_local_number(F.col("raw")).alias("p")).collect()}
    assert got == cases


def test_month_step_overflows(spark):
    df = spark.createDataFrame([(datetime.date(2026, 1, 31),)], "d date")
    got = [df.select(month_step(F.col("d"), F.lit(k))).first()[0] for k in range(4)]
    assert got == [datetime.date(2026, 1, 31), datetime.date(2026, 3, 3), datetime.date(2026, 3, 31), datetime.date(2026, 5, 1)]


def test_local_format_rounds_half_even(spark):
    df = spark.createDataFrame([(313493.328,), (31.3493328,), (1234567.5,), (-1234.5,), (None,)], "x double")
    got = [r[0] for r in df.select(format_local(F.col("x"), 0, "CLP ")).collect()]
    assert got == ["CLP 313.493", "CLP 31", "CLP 1.234.568", "CLP -1.234", None]
    assert df.select(format_local(F.col("x"), 2)).collect()[1][0] == "31,35"


def test_clean_text_laws(spark):
    # Made-up page text for the test.
    df = spark.createDataFrame([("contra-\nto  de\nmantención ",), (None,), ("a  b\r\n-c",)], "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert got[0] == "contrato de mantención"
    assert got[1] == ""
    assert got[2] == "a b -c"
    again = spark.createDataFrame([(g,) for g in got], "t string").select(clean_text(F.col("t"))).collect()
    assert [r[0] for r in again] == got


def test_word_tokens_and_cosine(spark):
    df = spark.createDataFrame([("¿Qué dice EL informe_2024?",)], "t string")
    assert df.select(word_tokens(F.col("t"))).first()[0] == ["qué", "dice", "el", "informe", "2024"]
    v = spark.createDataFrame([([1.0, 0.0], [1.0, 1.0]), ([0.0, 0.0], [1.0, 1.0])], "a array<double>, b array<double>")
    got = [r[0] for r in v.select(cosine(F.col("a"), F.col("b"))).collect()]
    assert abs(got[0] - 2 ** -0.5) < 1e-12 and got[1] == 0.0
