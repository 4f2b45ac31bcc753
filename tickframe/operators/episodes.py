"""Episodes of a logged backtest run and order timing against them.

A run's step log is continuous over its episodes; the done flag closes an episode. The
episode number of a step is the count of done rows before it in the run. A run can hold a
large share of all steps, and an episode may never end, so the steps are numbered chunk by
chunk, and one summary row per chunk carries open episodes over the chunk borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.windows import CHUNK, DEFAULT_CHUNK, in_chunks

RUN = "run_id"


def _chunks(trace: DataFrame, columns: list[str], chunk: int) -> DataFrame:
    """Distinct steps in chunks, each numbered from 1 within its run and chunk (``__row``)."""
    # Repeated rows are copies. The chunk is a function of the step, so deduplicating keeps the partitioning.
    steps = in_chunks(trace.select(*columns), chunk).repartition(RUN, CHUNK).dropDuplicates([RUN, CHUNK, "step"])
    return steps.withColumn("__row", F.row_number().over(Window.partitionBy(RUN, CHUNK).orderBy("step")))


def _open_episodes(trace: DataFrame, chunk: int) -> DataFrame:
    """Per run and chunk, what its steps need to know of the chunks before and after it.

    An episode that crosses the chunk's first or last step continues there: ``__open`` and ``__rest`` count its
    steps in earlier and later chunks, ``__closes`` tells whether a later chunk ends it, ``__end`` is its last step.
    """
    done = lambda column: F.when(F.col("done"), F.col(column))
    per_chunk = _chunks(trace, [RUN, "step", "mid", "done"], chunk).groupBy(RUN, CHUNK).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("done").alias("dones"),
        F.min(done("__row")).alias("first_done"),
        F.max(done("__row")).alias("last_done"),
        F.min(done("step")).alias("head_end"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.max_by("mid", "step").alias("last_mid"),
    )
    run = Window.partitionBy(RUN).orderBy(CHUNK)
    before = run.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(RUN).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("rows").over(before), F.lit(0))
    placed = per_chunk.withColumns({"start": start, "end": start + F.col("rows")})
    next_close = F.min(F.col("start") + F.col("first_done")).over(after)
    return placed.select(
        RUN,
        CHUNK,
        F.coalesce(F.sum("dones").over(before), F.lit(0)).alias("__episodes"),
        (F.col("start") - F.coalesce(F.max(F.col("start") + F.col("last_done")).over(before), F.lit(0))).alias("__open"),
        (F.coalesce(next_close, F.max("end").over(after), F.col("end")) - F.col("end")).alias("__rest"),
        next_close.isNotNull().alias("__closes"),
        F.coalesce(F.min("head_end").over(after), F.max("last_step").over(after), F.col("last_step")).alias("__end"),
        F.lag("last_mid").over(run).alias("__mid_before"),
        F.lead("first_step").over(run).alias("__step_after"),
    )


def episode_split(trace: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Distinct steps of each run with their episode and their place in it.

    Adds ``episode``, ``step_in_episode``, ``episode_steps``, ``complete``, the episode's ``last_step``, and within
    the episode the ``prev_mid`` and ``next_step`` (NULL at its ends). All trace columns are kept. Rows repeated by
    re-logging (same run and step) appear once. No task holds more than ``chunk`` steps of a run, so an episode
    that never ends is spread like any other.
    """
    in_chunk = Window.partitionBy(RUN, CHUNK).orderBy("step")
    steps = _chunks(trace, trace.columns, chunk).withColumns(
        {
            "__dones": F.count_if("done").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)),
            "__prev_mid": F.lag("mid").over(in_chunk),
            "__next": F.lead("step").over(in_chunk),
        }
    )
    # The steps between two done flags of the chunk.
    segment = Window.partitionBy(RUN, CHUNK, "__dones")
    steps = steps.withColumns(
        {
            "__at": F.col("__row") - F.min("__row").over(segment),
            "__steps": F.count(F.lit(1)).over(segment),
            "__done": F.max("done").over(segment),
            "__last": F.max("step").over(segment),
        }
    ).join(_open_episodes(trace, chunk), on=[RUN, CHUNK], how="left")
    first, last = F.col("__dones") == 0, ~F.coalesce("__done", F.lit(False))
    earlier = F.when(first, F.col("__open")).otherwise(F.lit(0))
    later = F.when(last, F.col("__rest")).otherwise(F.lit(0))
    end = F.when(last, F.col("__end")).otherwise(F.col("__last"))
    return steps.select(
        *trace.columns,
        (F.col("__episodes") + F.col("__dones")).cast("bigint").alias("episode"),
        (F.col("__at") + earlier).cast("bigint").alias("step_in_episode"),
        (F.col("__steps") + earlier + later).cast("bigint").alias("episode_steps"),
        F.when(last & F.col("__closes"), F.lit(True)).otherwise(F.col("__done")).alias("complete"),
        end.alias("last_step"),
        F.when(F.col("__at") + earlier > 0, F.when(F.col("__row") == 1, F.col("__mid_before")).otherwise(F.col("__prev_mid"))).alias("prev_mid"),
        F.when(F.col("step") < end, F.coalesce("__next", "__step_after")).alias("next_step"),
    )


def order_latency_match(steps: DataFrame, latency: int = 1) -> DataFrame:
    """Each step's order against the step it meets ``latency + 1`` steps later, if in the same episode.

    An equi-join on (run, due step), so the answer is exact even where steps are missing.
    """
    return latency_match(steps, [latency]).drop("latency")


def latency_match(steps: DataFrame, latencies: list[int]) -> DataFrame:
    """:func:`order_latency_match` for several latencies at once (one join for all)."""
    orders = steps.select(
        RUN, "step", "episode", F.explode(F.array(*[F.lit(int(x)) for x in latencies])).alias("latency")
    ).withColumn("due_step", F.col("step") + F.col("latency") + 1)
    market = steps.select(
        RUN,
        F.col("step").alias("due_step"),
        F.col("episode").alias("__due_episode"),
        F.col("mid").alias("__due_mid"),
        F.col("spread").alias("__due_spread"),
    )
    m = orders.join(market, on=[RUN, "due_step"], how="left")
    executes = F.coalesce(F.col("__due_episode") == F.col("episode"), F.lit(False))
    return m.select(
        RUN,
        "step",
        "episode",
        "latency",
        "due_step",
        executes.alias("executes"),
        F.when(executes, F.col("__due_mid")).alias("due_mid"),
        F.when(executes, F.col("__due_spread")).alias("due_spread"),
    )


def latency_sweep(steps: DataFrame, latencies: tuple[int, ...] = (1, 2, 5, 10)) -> DataFrame:
    """Per run and latency: actions, executed, expired and executed share."""
    m = latency_match(steps, list(latencies))
    agg = m.groupBy(RUN, "latency").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if("executes").alias("executed")
    )
    return agg.select(
        RUN,
        F.col("latency").cast("int").alias("latency"),
        "actions",
        "executed",
        (F.col("actions") - F.col("executed")).alias("expired"),
        (F.col("executed") / F.col("actions")).alias("executed_share"),
    )
