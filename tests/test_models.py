"""Forecasts, the price model and anomaly flags checked against exact
answers on data the tests build."""

import random

import numpy as np
import pytest

from starmill import schema as S
from starmill.plans import forecast, pricing
from starmill.plans.silver import build_silver


def _rows(spark, recs):
    return spark.createDataFrame(recs, S.LANDING_SCHEMA)


def _sale(branch, dealer, model, revenue, units, year, month, day=1):
    # Made-up sales rows for the tests.
    return (branch, dealer, model, revenue, units, f"DT{year % 100:03d}{month:02d}", day, month,
            year, f"Branch {branch}", f"Dealer {dealer}")


def test_forecast_recovers_trend_and_season(spark):
    recs = []
    season = [0, 5, 10, 3, -4, 8, 2, -6, 1, 7, -3, 4]
    for k in range(36):
        year, month = 2020 + k // 12, k % 12 + 1
        recs.append(_sale("BR1", "DLR1", "Aro-M1", 10, 100 + 2 * k + season[month - 1], year, month))
    for k in range(2):
        recs.append(_sale("BR2", "DLR1", "Aro-M1", 10, 7, 2023, k + 1))
    out = {(r.Branch_ID, r.Year, r.Month): r for r in
           forecast.forecast_branch_monthly_units(_rows(spark, recs)).collect()}
    for k in range(36, 39):
        year, month = 2020 + k // 12, k % 12 + 1
        r = out[("BR1", year, month)]
        assert r.method == "trend+season"
        assert r.forecast_units == pytest.approx(100 + 2 * k + season[month - 1], abs=1e-6)
    assert out[("BR2", 2023, 3)].method == "mean"
    assert out[("BR2", 2023, 3)].forecast_units == pytest.approx(7.0)


def test_price_model_equals_least_squares(spark, small_dir):
    silver = build_silver(spark.read.parquet(f"{small_dir}/sales_landing.parquet"))
    got = pricing.model_price_regression(silver).collect()
    rows = pricing.priced_rows(silver).collect()
    cats = sorted({r.model_category for r in rows})
    brs = sorted({r.Branch_ID for r in rows})

    def x(c, b, y):
        v = [1.0, float(y)] + [1.0 if c == k else 0.0 for k in cats] + [1.0 if b == k else 0.0 for k in brs]
        return v

    X = np.array([x(r.model_category, r.Branch_ID, r.Year) for r in rows])
    y = np.array([r.log_price for r in rows])
    coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    for r in got:
        expect = float(np.exp(np.array(x(r.model_category, r.Branch_ID, r.Year)) @ coef))
        assert r.predicted_rev_per_unit == pytest.approx(expect, rel=1e-6)


def test_price_model_takes_empty_names_and_many_branches(spark, monkeypatch):
    # Made-up sales whose price is exactly category x branch; one category and one branch are empty texts.
    recs = [_sale(b, "DLR1", m, p * q * 1000, 1000, y, 1)
            for m, p in (("-M5", 3), ("Aro-M1", 5), ("Bex-M1", 8))
            for b, q in (("", 2), ("BR1", 7), ("BR2", 9)) for y in (2020, 2021)]
    silver = build_silver(_rows(spark, recs))
    for direct in (pricing.DIRECT_LEVELS, 0):
        monkeypatch.setattr(pricing, "DIRECT_LEVELS", direct)
        got = pricing.model_price_regression(silver).collect()
        assert len(got) == 18 and {r.model_category for r in got} == {"", "Aro", "Bex"}
        for r in got:
            assert r.predicted_rev_per_unit == pytest.approx(r.observed_rev_per_unit, rel=1e-6)


def test_price_model_beats_the_mean_on_held_out_rows(spark, data_root):
    silver = build_silver(spark.read.parquet(f"{data_root}/sf0.01/sales_landing.parquet"))
    train, test = silver.randomSplit([0.8, 0.2], seed=7)
    model = pricing.fit_price_model(train)
    t = pricing.predict_prices(model, pricing.priced_rows(test)).collect()
    y = np.array([r.log_price for r in t])
    pred = np.log(np.array([r.predicted_rev_per_unit for r in t]))
    mean = np.mean([r.log_price for r in pricing.priced_rows(train).collect()])
    assert np.mean((y - pred) ** 2) < np.mean((y - mean) ** 2)


def test_anomalies_flag_injected_prices_only(spark):
    rng = random.Random(3)
    recs, injected = [], set()
    for m in range(15):
        base = 10000 * (m + 1)
        for i in range(60):
            branch = f"BR{i % 3}"
            units = rng.randint(1, 4)
            price = base * (1 + rng.uniform(-0.05, 0.05))
            dealer = f"DLR{m:02d}{i:03d}"
            if i == 7 and m % 3 == 0:
                price *= 10
                injected.add(dealer)
            recs.append(_sale(branch, dealer, f"Cat-M{m}", int(price * units), units, 2021, 1 + i % 12))
    flagged = pricing.revenue_per_unit_anomalies(build_silver(_rows(spark, recs))).collect()
    assert {r.Dealer_ID for r in flagged} == injected
