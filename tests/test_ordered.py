"""Carried values and running peaks for keys that hold much of a table."""

from __future__ import annotations

import random

from catalink.operators import ordered
from conftest import scale_dir


def hot_rows(seed):
    rng = random.Random(seed)
    return [(rng.choice([1, 1, 2, 3, 4]), t, rng.choice([None, None, t])) for t in rng.sample(range(5000), 900)]


def test_values_carry_over_partitions_of_a_hot_key(spark):
    rows = hot_rows(1)
    table = spark.createDataFrame(rows, "key long, at long, value long").repartition(5)
    ranged = ordered.in_ranges(table, ["key", "at"])
    assert ranged.where("key = 1").select("_pid").distinct().count() > 2
    want = []
    for key, at, value in rows:
        earlier = [r for r in rows if r[0] == key and r[1] < at and r[2] is not None]
        want.append((key, at, value, max(earlier, key=lambda r: r[1])[2] if earlier else None))
    got = ordered.last_value_before(table, "key", ["at"], "value", "before")
    assert {tuple(r) for r in got.collect()} == set(want) and got.count() == len(rows)


def test_peaks_of_a_hot_key(spark):
    rng = random.Random(2)
    rows = [(key, at, rng.choice([-2, -1, 1, 2])) for key, at, _ in hot_rows(2)] + [(1, None, 3), (9, None, 1), (9, 5, -1)]
    want = []
    for key in {r[0] for r in rows}:
        total, best = 0, None
        for _, at, change in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0)):
            total += change
            if best is None or total > best[0]:
                best = (total, at)
        want.append((key, *best, total))
    got = ordered.peaks(spark.createDataFrame(rows, "key long, at long, change long"), "key", "at", "change")
    assert {tuple(r) for r in got.collect()} == set(want)
