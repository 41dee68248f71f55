"""Order statistics, fits and sampling against numpy on frames built here."""

import random

import numpy as np
from pyspark.sql import functions as F

from marea.operators.stats import bernoulli_keep, exact_median, line_fit, two_way_effects


def test_exact_median_matches_numpy_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [(0 if i < 3000 else 1 + i % 9, i, round(rnd.gauss(0, 10), 3)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g int, id long, v double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v", "id").collect()}
    for g in set(r[0] for r in rows):
        vals = [r[2] for r in rows if r[0] == g]
        assert got[g][0] == len(vals)
        assert abs(got[g][1] - float(np.median(vals))) < 1e-12


def test_line_fit_matches_polyfit(spark):
    xs = list(range(2000, 2012))
    ys = [3.0 * x - 5000 + ((x * 37) % 11) for x in xs]
    row = line_fit(spark.createDataFrame(list(zip(["a"] * 12, xs, ys)), "k string, x int, y double"), ["k"], "x", "y").first()
    slope, intercept = np.polyfit(xs, ys, 1)
    assert abs(row.slope - slope) < 1e-9 and abs(row.intercept - intercept) < 1e-6
    flat = line_fit(spark.createDataFrame([("a", 1, 2.0), ("a", 2, 2.0)], "k string, x int, y double"), ["k"], "x", "y")
    assert flat.first().r2 is None


def test_two_way_effects_give_least_squares_fits(spark):
    rnd = random.Random(3)
    rows = []
    for unit in range(12):
        for period in range(2000, 2010):
            if rnd.random() < 0.8:
                rows.append((unit, period, unit * 2.0 + (period - 2000) * 0.5 + rnd.gauss(0, 1)))
    rows.append((0, 2000, 1.0))  # a repeated cell counts separately
    df = spark.createDataFrame(rows, "u int, p int, v double")
    t, y = two_way_effects(df, "u", "p", "v")
    ts = {r.u: r.t for r in t.collect()}
    ys = {r.p: r.y for r in y.collect()}
    units, periods = sorted(ts), sorted(ys)
    design = np.zeros((len(rows), len(units) + len(periods)))
    for i, (u, p, _) in enumerate(rows):
        design[i, units.index(u)] = 1
        design[i, len(units) + periods.index(p)] = 1
    coef, *_ = np.linalg.lstsq(design, np.array([r[2] for r in rows]), rcond=None)
    for u in units:
        for p in periods:
            expected = coef[units.index(u)] + coef[len(units) + periods.index(p)]
            assert abs(ts[u] + ys[p] - expected) < 1e-6


def test_bernoulli_draw_repeats_and_has_the_right_size(spark):
    df = spark.range(0, 200_000)
    first = df.where(bernoulli_keep(F.col("id"), 0.01, 42))
    again = df.repartition(7).where(bernoulli_keep(F.col("id"), 0.01, 42))
    ids = sorted(r.id for r in first.collect())
    assert ids == sorted(r.id for r in again.collect())
    assert abs(len(ids) - 2000) <= 4 * 2000 ** 0.5 + 1
