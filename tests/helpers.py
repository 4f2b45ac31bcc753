"""Small made-up frames with the landed tables' schemas, for hand-computed test cases."""

from __future__ import annotations

import datetime as dt

from tickframe import schemas

DAY0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
DAY0_US = int(DAY0.timestamp()) * 1_000_000


def steps_frame(spark, rows):
    """rows: (run_id, step, mid, done) with the other trace columns filled in."""
    full = [
        (r, s, DAY0 + dt.timedelta(seconds=s), "ppo", "XYZ-USD", float(mid), 1.0, 0, 0, 0, 0.1, bool(done))
        for r, s, mid, done in rows
    ]
    return spark.createDataFrame(full, schemas.STEP_TRACE)


def fills_frame(spark, rows):
    """rows: (order_id, run_id, step, side, price, size, filled, fill_step)."""
    return spark.createDataFrame(
        [(o, r, s, side, float(p) if p is not None else None, float(sz), f, fs) for o, r, s, side, p, sz, f, fs in rows],
        schemas.FILL_LOG,
    )


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)
