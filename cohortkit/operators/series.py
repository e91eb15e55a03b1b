"""Ordered per-subject series: gap fills, interpolation, runs, sessions, alerts.

Every operator here needs each subject's readings in event order. Partitioning
windows by subject alone would put a heavy subject (one device may hold a large
share of all readings) into a single task. Instead the readings are split into
segments (the UTC day of the event, column ``_seg``, see
:func:`cohortkit.operators.dedup.latest_readings`), which bounds a window
partition at 86,400 rows whatever the data size:

1. Windows partitioned by ``(uuid, _seg)`` compute each value inside its segment.
2. A small summary (one row per subject-day) is aggregated from the segment's
   rows (from the windowed rows where it needs in-segment values).
3. Windows over the summary, partitioned by subject and ordered by segment,
   carry values across segment boundaries (last known value before the
   segment, first known value after it, running offsets).
4. The carried values are joined back on ``(uuid, _seg)`` and combined.

The summary has one row per subject-day, so it is orders of magnitude smaller
than the readings. Every segment has its summary row, so the join back is an
inner join, and the summary is made to read the same columns as the rows
(:func:`_keep_same_columns`): both branches then read one shuffle of the
readings (Spark reuses the exchange) and the readings keep their partitioning.
Pass only the columns a job uses: every input column is carried through both
branches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "uuid"
ORDER = "eventid"
SEG = "_seg"


def _in_segment(desc: bool = False) -> Window:
    order = F.col(ORDER).desc() if desc else F.col(ORDER)
    return (
        Window.partitionBy(KEY, SEG)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _segment_order() -> Window:
    return Window.partitionBy(KEY, SEG).orderBy(F.col(ORDER))


def _before_segment(desc: bool = False) -> Window:
    """Earlier segments of the same subject (later ones with ``desc``)."""
    order = F.col(SEG).desc() if desc else F.col(SEG)
    return Window.partitionBy(KEY).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _same_columns(df: DataFrame) -> list[Column]:
    """Cheap aggregates over every input column (see :func:`_keep_same_columns`)."""
    return [F.count(F.col(f"`{c}`")).alias(f"_seen_{i}") for i, c in enumerate(df.columns) if c not in (KEY, SEG)]


def _keep_same_columns(summary: DataFrame) -> DataFrame:
    """Keep the summary branch reading every input column.

    The condition is always true (counts are never negative) but consumes the
    :func:`_same_columns` aggregates, so column pruning leaves the summary
    branch with the same columns as the row branch. Both plans then match and
    Spark shuffles the readings once for both branches instead of twice.
    """
    seen = [c for c in summary.columns if c.startswith("_seen_")]
    if not seen:
        return summary
    cond = None
    for c in seen:
        cond = (F.col(c) >= 0) if cond is None else cond & (F.col(c) >= 0)
    return summary.where(cond).drop(*seen)


def _when_present(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.col(ORDER))


def forward_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each column replaced by its last non-NULL value at or before the row.

    Leading gaps stay NULL; fills never cross subjects. Each column is filled
    independently.
    """
    w = _in_segment()
    inner = df.withColumns({f"_ff_{c}": F.last(F.col(c), ignorenulls=True).over(w) for c in columns})
    summary = df.groupBy(KEY, SEG).agg(
        *[F.max_by(F.col(c), _when_present(c)).alias(f"_last_{c}") for c in columns], *_same_columns(df)
    ).transform(_keep_same_columns)
    before = _before_segment()
    carry = summary.select(
        KEY,
        SEG,
        *[F.last(F.col(f"_last_{c}"), ignorenulls=True).over(before).alias(f"_prev_{c}") for c in columns],
    )
    joined = inner.join(carry, [KEY, SEG], "inner")
    filled = joined.withColumns(
        {c: F.coalesce(F.col(f"_ff_{c}"), F.col(f"_prev_{c}")) for c in columns}
    )
    return filled.drop(*[f"_ff_{c}" for c in columns], *[f"_prev_{c}" for c in columns])


def gap_fills(df: DataFrame, value: str) -> DataFrame:
    """Add forward, backward, forward-then-backward and linear fills of ``value``.

    New columns: ``filled_forward`` (last known value at or before the row),
    ``filled_backward`` (first known value at or after it),
    ``filled_forward_backward`` (forward, else backward) and ``interpolated``
    (linear in reading position between the surrounding observations; after
    the last observation its value; before the first, NULL).

    Positions are never materialised: between two observations every reading
    is a gap, so the distance to the previous observation is the number of gaps
    since it, and running gap counts carry across segments as offsets.
    """
    y = F.col(value)
    is_gap = F.when(y.isNull(), 1).otherwise(0)
    asc, desc = _in_segment(), _in_segment(desc=True)
    a = df.withColumn("_cn", F.sum(is_gap).over(asc))
    a = a.withColumns(
        {
            "_ff": F.last(y, ignorenulls=True).over(asc),
            "_ffm": F.last(F.when(y.isNotNull(), F.col("_cn")), ignorenulls=True).over(asc),
        }
    ).withColumns(
        {
            "_bf": F.last(y, ignorenulls=True).over(desc),
            "_bfm": F.last(F.when(y.isNotNull(), F.col("_cn")), ignorenulls=True).over(desc),
        }
    )
    summary = a.groupBy(KEY, SEG).agg(
        F.count_if(y.isNull()).alias("_gaps"),
        F.max_by(y, _when_present(value)).alias("_last_y"),
        F.max_by(F.col("_cn"), _when_present(value)).alias("_last_m"),
        F.min_by(y, _when_present(value)).alias("_first_y"),
        F.min_by(F.col("_cn"), _when_present(value)).alias("_first_m"),
        *_same_columns(df),
    ).transform(_keep_same_columns)
    before, after = _before_segment(), _before_segment(desc=True)
    with_off = summary.withColumn("_off", F.coalesce(F.sum("_gaps").over(before), F.lit(0)))
    carry = with_off.select(
        KEY,
        SEG,
        "_off",
        F.last("_last_y", ignorenulls=True).over(before).alias("_prev_y"),
        F.last(F.col("_off") + F.col("_last_m"), ignorenulls=True).over(before).alias("_prev_m"),
        F.last("_first_y", ignorenulls=True).over(after).alias("_next_y"),
        F.last(F.col("_off") + F.col("_first_m"), ignorenulls=True).over(after).alias("_next_m"),
    )
    j = a.join(carry, [KEY, SEG], "inner")
    ff = F.coalesce(F.col("_ff"), F.col("_prev_y"))
    ff_m = F.coalesce(F.col("_off") + F.col("_ffm"), F.col("_prev_m"))
    bf = F.coalesce(F.col("_bf"), F.col("_next_y"))
    bf_m = F.coalesce(F.col("_off") + F.col("_bfm"), F.col("_next_m"))
    since = (F.col("_off") + F.col("_cn") - ff_m).cast("double")
    span = (bf_m - ff_m + 1).cast("double")
    interpolated = (
        F.when(y.isNotNull(), y)
        .when(ff.isNull(), F.lit(None))
        .when(bf.isNull(), ff)
        .otherwise(ff + (bf - ff) * since / span)
    )
    out = j.withColumns(
        {
            "filled_forward": ff,
            "filled_backward": bf,
            "filled_forward_backward": F.coalesce(ff, bf),
            "interpolated": interpolated,
            "_gap_run": F.when(y.isNull(), F.coalesce(ff_m, F.lit(-1))),
        }
    )
    return out.drop("_cn", "_ff", "_ffm", "_bf", "_bfm", "_off", "_prev_y", "_prev_m", "_next_y", "_next_m")


def neighbours(df: DataFrame, value: str) -> DataFrame:
    """Add the nearest known ``value`` before and after each reading, itself left out.

    New columns: ``at`` (the reading's position in its subject's series, from 1),
    ``before`` and ``after`` (those values) and ``before_at`` and ``after_at`` (their
    positions); NULL where there is none.
    """
    y, known_at = F.col(value), F.when(F.col(value).isNotNull(), F.col("_pos"))
    past = _segment_order().rowsBetween(Window.unboundedPreceding, -1)
    future = Window.partitionBy(KEY, SEG).orderBy(F.col(ORDER).desc()).rowsBetween(Window.unboundedPreceding, -1)
    a = df.withColumn("_pos", F.row_number().over(_segment_order()))
    for side, w in (("past", past), ("future", future)):
        a = a.withColumns({f"_{side}_y": F.last(y, ignorenulls=True).over(w), f"_{side}_at": F.last(known_at, ignorenulls=True).over(w)})
    summary = a.groupBy(KEY, SEG).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(y, known_at).alias("_last_y"),
        F.max(known_at).alias("_last_at"),
        F.min_by(y, known_at).alias("_first_y"),
        F.min(known_at).alias("_first_at"),
        *_same_columns(df),
    ).transform(_keep_same_columns)
    before, after = _before_segment(), _before_segment(desc=True)
    carry = summary.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        KEY,
        SEG,
        "_off",
        F.last("_last_y", ignorenulls=True).over(before).alias("_prev_y"),
        F.last(F.col("_off") + F.col("_last_at"), ignorenulls=True).over(before).alias("_prev_at"),
        F.last("_first_y", ignorenulls=True).over(after).alias("_next_y"),
        F.last(F.col("_off") + F.col("_first_at"), ignorenulls=True).over(after).alias("_next_at"),
    )
    return a.join(carry, [KEY, SEG], "inner").select(
        *df.columns,
        (F.col("_off") + F.col("_pos")).alias("at"),
        F.coalesce("_past_y", "_prev_y").alias("before"),
        F.coalesce(F.col("_off") + F.col("_past_at"), "_prev_at").alias("before_at"),
        F.coalesce("_future_y", "_next_y").alias("after"),
        F.coalesce(F.col("_off") + F.col("_future_at"), "_next_at").alias("after_at"),
    )


def gap_runs(df: DataFrame, value: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Maximal runs of consecutive readings whose ``value`` is NULL.

    One row per run: ``uuid``, ``run_start``, ``run_end`` (first and last
    eventid), ``n_readings`` and any ``extra`` aggregates. A run is named by
    the running gap count at the observation before it, which is constant
    within a run and distinct between runs; the final grouping uses map-side
    partial aggregation, so a very long run is no hot spot.
    """
    fills = gap_fills(df, value).where(F.col("_gap_run").isNotNull())
    aggs = [
        F.min(ORDER).alias("run_start"),
        F.max(ORDER).alias("run_end"),
        F.count(F.lit(1)).alias("n_readings"),
    ] + [c.alias(name) for name, c in (extra or {}).items()]
    return fills.groupBy(KEY, "_gap_run").agg(*aggs).drop("_gap_run")


def sessions(df: DataFrame, max_gap: int = 600, extra: dict[str, Column] | None = None) -> DataFrame:
    """Group readings into sessions split where consecutive events are more
    than ``max_gap`` seconds apart.

    One row per session: ``uuid``, ``session_start``, ``session_end``,
    ``n_readings`` and any ``extra`` aggregates. A session is named by its
    first eventid: the latest session start at or before each reading.
    """
    w = _segment_order()
    prev = F.lag(ORDER).over(w)
    a = df.withColumn("_prev", prev).withColumn(
        "_inner_start",
        F.max(F.when(F.col("_prev").isNotNull() & (F.col(ORDER) - F.col("_prev") > max_gap), F.col(ORDER))).over(
            _in_segment()
        ),
    )
    summary = a.groupBy(KEY, SEG).agg(
        F.min(ORDER).alias("_min"),
        F.max(ORDER).alias("_max"),
        F.max("_inner_start").alias("_seg_inner"),
        *_same_columns(df),
    ).transform(_keep_same_columns)
    before = _before_segment()
    s = summary.withColumn("_prev_max", F.last("_max").over(before))
    s = s.withColumn(
        "_first_start",
        F.when(F.col("_prev_max").isNull() | (F.col("_min") - F.col("_prev_max") > max_gap), F.col("_min")),
    )
    s = s.withColumn("_seg_start", F.greatest("_seg_inner", "_first_start"))
    carry = s.select(KEY, SEG, "_first_start", F.max("_seg_start").over(before).alias("_carry_start"))
    j = a.join(carry, [KEY, SEG], "inner")
    start = F.coalesce(F.col("_inner_start"), F.col("_first_start"), F.col("_carry_start"))
    aggs = [F.max(ORDER).alias("session_end"), F.count(F.lit(1)).alias("n_readings")] + [
        c.alias(name) for name, c in (extra or {}).items()
    ]
    return j.withColumn("session_start", start).groupBy(KEY, "session_start").agg(*aggs)


def last_value_before(summary: DataFrame, value: str) -> DataFrame:
    """Per (uuid, _seg) of a segment summary: the last non-NULL ``value`` of the
    subject's earlier segments (column ``_carry_v``)."""
    return summary.select(
        KEY, SEG, F.last(F.col(value), ignorenulls=True).over(_before_segment()).alias("_carry_v")
    )


def falls_below(df: DataFrame, value: str, threshold: float, carry: DataFrame | None = None) -> DataFrame:
    """Readings where ``value`` drops below ``threshold``.

    Over each subject's readings with a non-NULL ``value`` in event order: a
    reading below the threshold whose previous such reading was at or above
    it, or that has no previous one. ``carry`` (uuid, _seg, _carry_v) may
    supply the value before each segment when ``df`` holds only some segments.
    """
    present = df.where(F.col(value).isNotNull())
    a = present.withColumn("_prev_v", F.lag(value).over(_segment_order()))
    if carry is None:
        summary = present.groupBy(KEY, SEG).agg(
            F.max_by(F.col(value), F.col(ORDER)).alias("_last_v"), *_same_columns(present)
        ).transform(_keep_same_columns)
        carry = last_value_before(summary, "_last_v")
    j = a.join(carry, [KEY, SEG], "inner")
    before_v = F.coalesce(F.col("_prev_v"), F.col("_carry_v"))
    alert = (F.col(value) < threshold) & (before_v.isNull() | (before_v >= threshold))
    return j.where(alert).drop("_prev_v", "_carry_v")
