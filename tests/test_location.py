"""Missing locations: the fitted model and the accuracy of gap fills."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.logistic import fit_logistic
from cohortkit.plans.location import CONDITIONS, gap_fill_accuracy, location_missingness_model
from tests.tables import FEATURES, reading, write_tables


def fit(spark, rows, features=("a", "b")):
    return fit_logistic(spark.createDataFrame(rows, "y boolean, a double, b double"), F.col("y"), list(features))


def test_equals_a_fit_of_the_same_rows(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(50, 7, 900), rng.integers(0, 2, 900)])
    y = rng.random(900) < 1 / (1 + np.exp(4 - 0.09 * x[:, 0] + 1.2 * x[:, 1]))
    found = fit(spark, [(bool(t), *map(float, v)) for t, v in zip(y, x, strict=True)] + [(None, 1.0, 1.0), (True, None, 0.0)])
    # Steepest ascent with the curvature's upper bound: another way to the same maximum.
    z = np.column_stack([np.ones(900), (x - x.mean(0)) / x.std(0, ddof=1)])
    beta, bound = np.zeros(3), np.linalg.inv(z.T @ z / 4)
    for _ in range(3000):
        p = 1 / (1 + np.exp(-z @ beta))
        beta = beta + bound @ z.T @ (y - p)
    errors = np.sqrt(np.diag(np.linalg.inv(z.T @ (z * (p * (1 - p))[:, None]))))
    assert found.rows == 900
    assert np.allclose([found.effects["a"], found.effects["b"]], np.column_stack([beta, errors])[1:], rtol=1e-7)


def test_one_binary_feature_has_a_closed_form(spark):
    rows = [(y, x, 3.0) for (y, x), n in {(True, 1.0): 30, (True, 0.0): 10, (False, 1.0): 20, (False, 0.0): 40}.items() for _ in range(n)]
    found = fit(spark, rows)
    assert set(found.effects) == {"a"}
    deviation = math.sqrt(100 * 0.25 / 99)
    assert found.effects["a"][0] == pytest.approx(deviation * math.log(30 * 40 / (10 * 20)))
    assert found.effects["a"][1] == pytest.approx(deviation * math.sqrt(1 / 30 + 1 / 10 + 1 / 20 + 1 / 40))


@pytest.mark.parametrize("case", ["parted", "parted but for ties", "parted by two", "collinear", "one label", "no rows"])
def test_no_finite_maximum(spark, case):
    rng = random.Random(1)
    draw = [(rng.random(), rng.random()) for _ in range(60)]
    rows = {
        "parted": [(a > 0.5, a, b) for a, b in draw],
        "parted but for ties": [(a > 0.5 if k % 3 else k % 2 == 0, a if k % 3 else 0.5, b) for k, (a, b) in enumerate(draw)],
        "parted by two": [(a + 2 * b > 1.5, a, b) for a, b in draw],
        "collinear": [(rng.random() > 0.5, a, 2 - 3 * a) for a, b in draw],
        "one label": [(True, a, b) for a, b in draw],
        "no rows": [],
    }[case]
    found = fit(spark, rows)
    assert (found.rows, found.effects) == (len(rows), None)


def test_model_of_readings(spark, scratch):
    rng = random.Random(5)
    rows = []
    for k in range(400):
        battery = rng.random()
        values = {f: rng.random() for f in FEATURES} | {"battery_level": battery, "is_active": 1.0}
        values["latitude"] = math.nan if rng.random() > battery else 1.0
        rows.append(reading("u", k, **values))
    rows += [reading("u", 1000, gyro_magnitude_mean=math.nan), reading("U", 5, ingested=9999, latitude=None, battery_level=None)]
    got = {r["feature"]: r for r in location_missingness_model(spark, write_tables(scratch, sensor_readings=rows)).collect()}
    assert list(got) == CONDITIONS and all(r["n_readings"] == 399 for r in got.values())
    assert got["battery_level"]["odds_ratio"] < 0.5 and got["is_active"]["odds_ratio"] is got["is_active"]["standard_error"] is None
    assert 0.6 < got["screen_brightness"]["odds_ratio"] < 1.6


def test_accuracy_across_days(spark, scratch):
    rng = random.Random(8)
    series = {
        "a": {k * 7000: rng.choice([None, math.nan, rng.random()]) for k in range(80)},
        # A gap of several days, and one reading on each side.
        "b": {0: 1.0} | {40000 * k: None for k in range(1, 20)} | {800000: 5.0},
        "c": {5: 2.0},
        "d": {5: None, 6: 1.0, 86400: 2.0, 86401: 4.0},
    }
    rows = [reading(u, e, latitude=y) for u, points in series.items() for e, y in points.items()]
    errors, n = {"filled_forward": [], "filled_forward_backward": [], "interpolated": []}, 0
    for points in series.values():
        ys = [None if y is None or math.isnan(y) else y for _, y in sorted(points.items())]
        for p, y in enumerate(ys):
            if y is None:
                continue
            n += 1
            before = [q for q in range(p) if ys[q] is not None]
            after = [q for q in range(p + 1, len(ys)) if ys[q] is not None]
            if before:
                q = before[-1]
                errors["filled_forward"].append(ys[q] - y)
                line = ys[q] + (ys[after[0]] - ys[q]) * (p - q) / (after[0] - q) if after else ys[q]
                errors["interpolated"].append(line - y)
            if before or after:
                errors["filled_forward_backward"].append(ys[before[-1] if before else after[0]] - y)
    got = {r["method"]: r for r in gap_fill_accuracy(spark, write_tables(scratch, sensor_readings=rows)).collect()}
    assert got.keys() == errors.keys()
    for method, e in errors.items():
        expected = (n, len(e), np.mean(np.abs(e)), math.sqrt(np.mean(np.square(e))))
        assert tuple(got[method])[1:] == pytest.approx(expected)
