"""Running statistics merged episode by episode equal one pass over all earlier rows."""

import random

import numpy as np
import pytest

from tickframe.plans.online_scaling import scale_online_job


def test_batches_of_any_size_give_the_same_rows(spark, scratch):
    rng = random.Random(41)
    # Far from zero and with shifting means, where careless sums of squares lose all digits.
    rows = [(run, e * 50 + i, e, 1e6 + e + rng.random(), rng.gauss(0, 1)) for run in "ab" for e in range(8) for i in range(rng.randrange(1, 30))]
    table = spark.createDataFrame(rows, "run_id string, step bigint, episode bigint, x double, y double")
    expected = {}
    for run, step, episode, *values in rows:
        before = np.array([r[3:] for r in rows if r[0] == run and r[2] < episode])
        z = (np.array(values) - before.mean(0)) / np.sqrt(before.var(0) + 1e-8) if len(before) else np.array(values)
        expected[run, step] = (len(before), *z)
    for name, stops in (("once", [8]), ("stops", [1, 1, 5, 8])):
        for stop in stops:
            found = scale_online_job(spark, table.where(f"episode < {stop}"), ["x", "y"], f"{scratch}/{name}")
        found = {(r.run_id, r.step): (r.seen, *r.z) for r in found.collect()}
        assert found.keys() == expected.keys()
        assert all(found[k] == pytest.approx(expected[k], rel=1e-6, abs=1e-6) for k in expected)
