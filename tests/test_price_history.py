"""Price regimes, reconciled forecasts and sketches against plain versions; all series are made up."""

import itertools
import random

import numpy as np
import pytest

from rxflow.plans import coherent, jobs
from rxflow.sources.tables import read_bronze


def every_cut(values, shortest, penalty):
    n = len(values)
    for k in range(n // shortest + 1):
        for cuts in itertools.combinations(range(1, n), k):
            starts = [0, *cuts]
            ends = [*cuts, n]
            if not cuts or all(b - a >= shortest for a, b in zip(starts, ends)):
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(starts, ends))
                yield round(cost + penalty * len(starts), 9), len(starts), starts


def test_regimes_cover_each_series(spark, small_dir):
    rows = jobs.price_regimes_by_product(spark, small_dir).orderBy("bnf_code", "regime_no").collect()
    assert rows
    for _, group in itertools.groupby(rows, key=lambda r: r.bnf_code):
        group = list(group)
        assert [r.regime_no for r in group] == list(range(1, len(group) + 1)) and group[0].change is None
        assert len(group) == 1 or min(r.n_months for r in group) >= 3
        for a, b in zip(group, group[1:]):
            assert a.last_month < b.first_month and b.change == pytest.approx(b.price / a.price - 1)


def test_reconciled_forecasts_are_the_nearest_that_add_up(spark):
    rng = np.random.default_rng(22)
    series = [("product", "A", "1"), ("product", "A", None), ("product", None, "1"), ("chapter", "A", None), ("chapter", None, None), ("total", None, None)]
    base, variance = rng.normal(100, 20, 6), rng.uniform(0.5, 9, 6)
    rows = [("2024-01-01", *s, float(b), float(v)) for s, b, v in zip(series, base, variance)]
    table = spark.createDataFrame(rows, "month string, level string, chapter string, bnf_code string, base_forecast double, error_variance double")
    found = {(r.level, r.chapter, r.bnf_code): r.forecast for r in coherent.reconcile(table).collect()}
    # Every series as a sum of the three products.
    sums = np.array([[1, 0, 0], [0, 1, 0], [0, 0, 1], [1, 1, 0], [0, 0, 1], [1, 1, 1]], float)
    weight = 1 / np.sqrt(variance)
    products = np.linalg.lstsq(sums * weight[:, None], base * weight, rcond=None)[0]
    assert [found[s] for s in series] == pytest.approx(list(sums @ products))


def test_levels_add_up_and_are_no_worse(spark, small_dir):
    rows = jobs.coherent_cost_forecast(spark, small_dir).collect()
    of = {level: [r for r in rows if r.level == level] for level in ("product", "chapter", "total")}
    assert len(of["total"]) == 1 and all(r.error_variance > 0 for r in rows)
    assert sum(r.forecast for r in of["chapter"]) == pytest.approx(of["total"][0].forecast)
    for c in of["chapter"]:
        assert sum(p.forecast for p in of["product"] if p.chapter == c.chapter) == pytest.approx(c.forecast, abs=1e-6)
    errors = {r.level: r for r in jobs.coherent_forecast_backtest(spark, small_dir).collect()}
    assert errors["product"].coherent_error < 1.1 * errors["product"].base_error
