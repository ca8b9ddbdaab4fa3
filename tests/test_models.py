"""Forecast, clustering and anomaly scores checked against direct computation."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from rxflow.plans import models
from rxflow.sources.tables import read_bronze


def _months_back(d, k):
    y, m = divmod(d.year * 12 + d.month - 1 - k, 12)
    return dt.date(y, m + 1, 1)


def _expected_forecasts(monthly, target):
    """Weighted least squares by numpy for every product with rows before
    ``target``: (forecast, trend per month, months)."""
    first = {}
    for code, month in monthly:
        if month < target:
            first[code] = min(first.get(code, month), month)
    out = {}
    for code, start in first.items():
        n = (target.year - start.year) * 12 + target.month - start.month
        ages = np.arange(1, n + 1)
        ys = np.array([monthly.get((code, _months_back(target, int(a))), 0.0) for a in ages])
        if n == 1:
            out[code] = (ys[0], 0.0, 1)
        else:
            # polyfit squares its weights.
            slope, intercept = np.polyfit(ages, ys, 1, w=np.sqrt(0.5 ** (ages / 12.0)))
            out[code] = (intercept, -slope, n)
    return out


def _monthly(bronze):
    return {(r[0], r[1]): r[2] or 0.0 for r in models.product_monthly_cost(bronze).collect()}


def test_forecast_matches_weighted_least_squares_for_every_product(spark, small_dir):
    bronze = read_bronze(spark, small_dir)
    got = {r.bnf_code: r for r in models.forecast_product_cost_next_month(bronze).collect()}
    target = _months_back(bronze.select(F.max("data_load")).first()[0], -1)
    monthly = _monthly(bronze)
    expected = _expected_forecasts(monthly, target)
    assert got.keys() == expected.keys() == {code for code, _ in monthly}
    for code, (forecast, trend, n) in expected.items():
        r = got[code]
        size = max(1.0, abs(forecast), *(v for (c, _), v in monthly.items() if c == code))
        assert abs(r.forecast_nic - forecast) <= 1e-6 * size
        assert abs(r.trend_per_month - trend) <= 1e-6 * size
        assert (r.forecast_month, r.n_months) == (target, n)
        assert (r.lower_nic is None) == (n < 4)
        assert n < 4 or r.lower_nic <= r.forecast_nic <= r.upper_nic


def test_forecast_interval_covers_about_95_percent(spark):
    # Made-up products: a steady trend with noise of standard deviation 10.
    rng = np.random.default_rng(5)
    target = dt.date(2024, 1, 1)
    rows = [
        (f"p{p}", _months_back(target, age), float(1000 - 2 * age + rng.normal(0, 10)))
        for p in range(600)
        for age in range(0, 25)
    ]
    monthly = spark.createDataFrame(rows, "bnf_code string, month date, total_nic double")
    got = models.trend_forecasts(monthly, [target]).collect()
    inside = np.mean([abs(r.actual_nic - r.forecast_nic) <= r.half_width for r in got])
    assert len(got) == 600 and 0.92 <= inside <= 0.98


def test_forecast_of_an_empty_table_is_empty(spark, small_dir):
    empty = read_bronze(spark, small_dir).where("false")
    assert models.forecast_product_cost_next_month(empty).count() == 0
    assert models.forecast_backtest(empty).count() == 0


def test_clusters_cover_every_practice_once(spark, small_dir):
    bronze = read_bronze(spark, small_dir)
    first = models.practice_clusters_by_prescribing_mix(bronze, k=4).collect()
    again = models.practice_clusters_by_prescribing_mix(bronze, k=4).collect()
    codes = [r.practice_code for r in first]
    assert len(codes) == len(set(codes))
    expected = {
        r[0]
        for r in bronze.where("practice_code IS NOT NULL AND practice_code <> '-'").select("practice_code").distinct().collect()
    }
    assert set(codes) == expected
    assert all(0 <= r.cluster < 4 and r.distance >= 0 for r in first)
    assert sorted(first) == sorted(again)


def test_anomaly_peer_scores(spark, small_dir):
    bronze = read_bronze(spark, small_dir)
    scores = models.cost_anomaly_scores(bronze).collect()
    groups = {}
    for r in scores:
        groups.setdefault((r.month, r.icb_code), []).append(r)
    for rows in groups.values():
        logs = np.log1p(np.maximum([r.total_nic or 0.0 for r in rows], 0.0))
        if len(rows) > 1 and logs.std(ddof=1) > 0:
            z = (logs - logs.mean()) / logs.std(ddof=1)
            for r, expected in zip(rows, z):
                assert abs(r.z_peer - expected) < 1e-9
    per_month = {}
    for r in scores:
        per_month.setdefault(r.month, []).append(r.review_rank)
    for ranks in per_month.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_backtest_forecasts_every_product_from_earlier_months_only(spark, small_dir):
    bronze = read_bronze(spark, small_dir)
    latest = bronze.select(F.max("data_load")).first()[0]
    monthly = _monthly(bronze)
    got = {}
    for r in models.forecast_backtest(bronze, test_months=2).collect():
        got.setdefault(r.month, {})[r.bnf_code] = r
    assert set(got) == {latest, _months_back(latest, 1)}
    for month, rows in got.items():
        expected = _expected_forecasts(monthly, month)
        assert rows.keys() == expected.keys()
        for code, r in rows.items():
            size = max(1.0, *(v for (c, _), v in monthly.items() if c == code))
            assert abs(r.forecast_nic - expected[code][0]) <= 1e-6 * size
            assert r.actual_nic == monthly.get((code, month), 0.0)
    earlier = bronze.where(F.col("data_load") < F.lit(latest))
    for r in models.forecast_product_cost_next_month(earlier).collect():
        assert abs(r.forecast_nic - got[latest][r.bnf_code].forecast_nic) <= 1e-6 * max(1.0, abs(r.forecast_nic))
