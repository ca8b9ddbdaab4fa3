"""Parsing rules for the extract's numeric text."""

import math
from decimal import Decimal

from rxflow.functions import decimal_amount, lenient_date, lenient_double, lenient_int, month_of_key

INT_CASES = {
    "28": 28, "28.0": 28, "28.7": 28, "-2.9": -2, " 12 ": 12, ".5": 0, "-.5": 0, "5.": 5,
    ".": None, "1e3": None, "2147483647.9": 2147483647, "3000000000": None, "abc": None,
    "NaN": None, "": None, "+5": 5, "\t12": None, "-": None, "+": None, "00012.30": 12,
    None: None, "-2147483648": -2147483648, "2147483648": None,
}

DECIMAL_CASES = {
    "7.48": Decimal("7.48"), " -1.50 ": Decimal("-1.5"), "1e3": Decimal("1000"), "1.5E-3": Decimal("0.0015"),
    ".5": Decimal("0.5"), "5.": Decimal("5"), "NaN": None, "": None, "n/a": None, None: None, "1,000": None,
}


def _evaluate(spark, expr, cases):
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    return {r.v: r.x for r in df.select("v", expr("v").alias("x")).collect()}


def test_integer_rule(spark):
    assert _evaluate(spark, lenient_int, INT_CASES) == INT_CASES


def test_decimal_rule(spark):
    got = _evaluate(spark, decimal_amount, DECIMAL_CASES)
    assert {k: (None if v is None else Decimal(v).normalize()) for k, v in got.items()} == {
        k: (None if v is None else v.normalize()) for k, v in DECIMAL_CASES.items()
    }


def test_double_rule_keeps_nan(spark):
    got = _evaluate(spark, lenient_double, {"NaN": 0, " 2.5 ": 0, "nan": 0, "x": 0})
    assert math.isnan(got["NaN"]) and got[" 2.5 "] == 2.5
    assert got["nan"] is None and got["x"] is None


def test_month_of_key(spark):
    got = _evaluate(spark, month_of_key, {"202309": 0, "2023-09": 0, "20239": 0})
    assert str(got["202309"]) == "2023-09-01" and got["2023-09"] is None and got["20239"] is None


def test_date_rule(spark):
    got = _evaluate(spark, lenient_date, {" 2023-09-30 ": 0, "2024-02-30": 0, "2023-9-1": 0, "202309": 0, "": 0})
    assert {k: str(v) for k, v in got.items() if v} == {" 2023-09-30 ": "2023-09-30"}
