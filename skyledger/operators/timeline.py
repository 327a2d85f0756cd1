"""Skew-resistant lag and sessionization that never sort a key's full history in one task.

``Window.partitionBy(key)`` would send all rows of a hot key, such as a default transponder
address, to a single task. These operators partition by key *and* time bucket (slice) instead. Only
the few boundary rows of each bucket are brought together per key, to carry state across buckets.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, period_index, periods_between
from skyledger.functions.values import expand_struct_once
from skyledger.runtime import get_shuffle_partitions

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
AggregateSpec = tuple[Callable[[Column], Column], Column]

# The columns of every run summary, mapped to the functions that merge their partial aggregates.
_SUMMARY_AGGREGATES = {"first": F.min, "last": F.max, "row_count": F.sum}

# Sentinel bucket for null timestamps, which sort first.
_NULL_TIME_BUCKET = -(2**63)


def with_recent_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    fields: Sequence[str],
    max_gap_seconds: int,
) -> DataFrame:
    """Add the preceding row as ``previous``, keeping only rows within ``max_gap_seconds`` of it.

    ``previous`` is a struct of the timestamp and ``fields``. Timestamps must be unique per key. The
    last ``max_gap_seconds`` of each day are replicated into the next, so one shuffle is enough.
    """
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    return (
        df.filter(F.isnotnull(time_col))
        .withColumn(
            "_day",
            F.explode(
                periods_between(time_col, F.col(time_col) + max_gap_seconds, DAY)
            ),
        )
        .repartition(*keys, "_day")
        .withColumn("previous", F.lag(F.struct(time_col, *fields)).over(day_window))
        .filter(F.col("_day") == period_index(time_col, DAY))
        .filter(F.col(time_col) - F.col("previous")[time_col] <= max_gap_seconds)
        .drop("_day")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Mapping[str, Column],
    *,
    tiebreak: Sequence[str] = (),
    keep: Column | None = None,
    slices: Sequence[int] = (DAY,),
) -> DataFrame:
    """Add the previous non-null value per key for each of ``values``, with unbounded lookback.

    Where a value is null, its lagged column is null too. Rows with a null timestamp are dropped.
    The result is filtered by ``keep``, which may reference the new columns; other rows are pruned
    as soon as no adjacent row depends on them.

    ``slices`` are bucket sizes in seconds, each a multiple of the one before. A row with both
    neighbours in its bucket is resolved there. Boundary rows are resolved in the next larger
    bucket, and finally across the key's full history.
    """
    buckets = [period_index(time_col, bucket_seconds) for bucket_seconds in slices]
    keep = F.lit(True) if keep is None else keep
    return _resolve_previous_values(
        df.filter(F.isnotnull(time_col)),
        keys,
        [time_col, *tiebreak],
        values,
        keep,
        buckets,
    )


def with_previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    keep: Column,
) -> DataFrame:
    """Like ``with_previous``, but for data where many rows may share a key and timestamp.

    Time buckets cannot split such rows, so this uses evenly sized range partitions over the full
    sort order. The source partition ID acts as a salt to spread even identical rows.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = F.spark_partition_id()
    partitioned_df = (
        df.withColumn("_range", partition_id)
        .repartitionByRange(num_partitions, *keys, *order_cols, "_range")
        .withColumn("_range", partition_id)
        # Rows stay in the same partition; this tells the planner they are partitioned by _range.
        .repartitionById(num_partitions, "_range")
    )
    return _resolve_previous_values(
        partitioned_df, keys, order_cols, values, keep, [F.col("_range")]
    ).drop("_range")


def _resolve_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    keep: Column,
    slices: Sequence[Column],
) -> DataFrame:
    df = df.withColumns({name: F.lit(None) for name in (*values, "_settled_in")})
    for bucket_cols in (*([bucket] for bucket in slices), []):
        window = Window.partitionBy(*keys, *bucket_cols, "_settled_in").orderBy(
            *order_cols
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        updates, boundary_conditions = {}, []
        for name, value in values.items():
            previous_value = F.last(value, ignorenulls=True).over(preceding_window)
            updates[name] = F.coalesce(name, F.when(value.isNotNull(), previous_value))
            position = F.count(value).over(preceding_window)
            boundary_conditions.append(
                value.isNotNull()
                & position.isin(0, F.count(value).over(full_window) - 1)
            )
        if bucket_cols:
            resolved_bucket = F.when(~reduce(or_, boundary_conditions), slices[0])
            updates["_settled_in"] = F.coalesce("_settled_in", resolved_bucket)
        df = df.withColumns(updates).filter(F.isnull("_settled_in") | keep)
    return df.filter(keep).drop("_settled_in")


@dataclass(frozen=True)
class Runs:
    """Sessionizes each key's time-ordered rows into runs, such as flights or ground stays.

    ``breaks(previous, current)`` takes two consecutive rows, as structs of the timestamp and
    ``fields``, and returns whether the second starts a new run; null is treated as false. Keys must
    be strings, and timestamps must be unique per key. Null timestamps sort first.

    A *partial run* (``_piece``) is the part of a run within one time bucket (``_slice``). Partial
    runs are computed per bucket, and only the first and last in each can belong to a longer run::

        buckets  |-------- Monday --------|-------- Tuesday -------|
        partials  0 0 0   1 1 1 1   2 2 2   0 0 0 0   1 1   2 2 2
        runs      1 1 1   2 2 2 2   3 3 3   3 3 3 3   4 4   5 5 5
    """

    keys: Sequence[str]
    fields: Sequence[str]
    breaks: Callable[[Column, Column], Column]
    time: str = "api_timestamp"
    slice_seconds: int = DAY

    def summarize(
        self,
        df: DataFrame,
        agg_specs: Mapping[str, AggregateSpec] | None = None,
        *,
        keep: Column | None = None,
        numbered: bool = False,
        resume: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per run with its keys, ``first``, ``last``, ``row_count`` and aggregates.

        Makes a single pass over the data: each bucket is aggregated into partial runs, which are
        then merged across bucket boundaries.

        ``keep`` filters runs by their summary. ``numbered`` adds the sequence number ``run``, which
        also counts filtered-out runs. This shuffles all retained runs of a key to one task, so
        ``keep`` should bound their number per bucket. ``resume`` holds summaries of earlier runs
        that the input may extend.
        """
        agg_specs = agg_specs or {}
        keep = F.lit(True) if keep is None else keep
        partial_runs = self._pieces(self._cut(df), agg_specs, keep)
        if resume is not None:
            prior_runs = resume.withColumns(
                {"_piece": F.lit(0), "_at_edge": F.lit(True)}
            )
            partial_runs = partial_runs.unionByName(
                prior_runs, allowMissingColumns=True
            )
        merge_fns = _SUMMARY_AGGREGATES | {
            name: agg_fn for name, (agg_fn, _) in agg_specs.items()
        }
        merge_exprs = (
            merge_fn(F.col(name)).alias(name) for name, merge_fn in merge_fns.items()
        )
        runs = (
            self._number(partial_runs, numbered)
            .groupBy(*self.keys, "_apart", "run")
            .agg(*merge_exprs)
        )
        return runs.filter(keep).drop("_apart", *(() if numbered else ("run",)))

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``previous`` (the preceding row), ``starts_run`` and ``run`` (1-based per key)."""
        previous = F.coalesce("_before", "_carried")
        return self._with_slice_facts(df, Runs._openings).select(
            *df.columns,
            previous.alias("previous"),
            self._starts(previous, self._row()).alias("starts_run"),
            (F.col("_first_run") + F.col("_piece")).alias("run"),
        )

    def members(self, df: DataFrame, keep: Column) -> DataFrame:
        """Return the rows of runs matching ``keep``, each with its run number and summary.

        ``previous`` is the preceding row within the same run.
        """
        continues_run = F.col(self.time) > F.col("first")[self.time]
        previous = F.when(continues_run, F.coalesce("_before", "_carried"))
        return (
            self._with_slice_facts(df, partial(Runs._kept_runs, keep=keep))
            .select("*", expand_struct_once(F.col("_runs")[F.col("_piece")]))
            .filter(F.isnotnull("run"))
            .select(
                *df.columns, previous.alias("previous"), "run", *_SUMMARY_AGGREGATES
            )
        )

    def aggregates(self, agg_specs: Mapping[str, AggregateSpec]) -> list[Column]:
        """Return the summary aggregate expressions for rows already grouped by run."""
        return [
            F.min(self._row()).alias("first"),
            F.max(self._row()).alias("last"),
            F.count("*").alias("row_count"),
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in agg_specs.items()),
        ]

    def _row(self) -> Column:
        return F.struct(self.time, *self.fields)

    def _starts(self, previous: Column, current: Column) -> Column:
        return previous.isNull() | self.breaks(previous, current).eqNullSafe(True)

    def _cut(self, df: DataFrame) -> DataFrame:
        """Index each bucket's partial runs from 0. Only index 0 can continue an earlier run."""
        window = Window.partitionBy(*self.keys, "_slice").orderBy(self.time)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        bucket = F.coalesce(
            period_index(self.time, self.slice_seconds), F.lit(_NULL_TIME_BUCKET)
        )
        previous = F.col("_before")
        starts_new_run = previous.isNotNull() & self._starts(previous, self._row())
        return (
            df.withColumn("_slice", bucket)
            # The window's implicit shuffle would carry each row twice: flat and as a struct.
            .repartition(*self.keys, "_slice")
            .select(
                "*",
                F.lag(self._row()).over(window).alias("_before"),
                F.lead(self.time).over(window).alias("_next_time"),
            )
            .select(
                "*",
                F.count_if(starts_new_run).over(running_window).alias("_piece"),
                (previous.isNull() | F.isnull("_next_time")).alias("_at_edge"),
            )
        )

    def _pieces(
        self,
        bucketed_df: DataFrame,
        agg_specs: Mapping[str, AggregateSpec],
        keep: Column,
    ) -> DataFrame:
        """Aggregate partial runs, retaining those at a bucket boundary or matching ``keep``."""
        return (
            bucketed_df.groupBy(*self.keys, "_slice", "_piece")
            .agg(*self.aggregates(agg_specs), F.max("_at_edge").alias("_at_edge"))
            .filter(F.col("_at_edge") | keep)
        )

    def _number(self, partial_runs: DataFrame, numbered: bool) -> DataFrame:
        """Assign the same ``_apart`` and ``run`` grouping keys to all parts of a run."""
        # Interior runs are complete, so they stay partitioned by bucket unless numbered per key.
        interior_bucket = F.when(
            ~F.col("_at_edge") & F.lit(not numbered), F.col("_slice")
        )
        window = Window.partitionBy(*self.keys, "_apart").orderBy("_start")
        partial_index = F.col("_piece")
        starts_new_run = self._starts(F.col("_carried"), F.col("first")).cast("long")
        increment = F.when(partial_index == 0, starts_new_run).otherwise(
            partial_index - F.col("_piece_before")
        )
        return (
            partial_runs.withColumns(
                {"_apart": interior_bucket, "_start": F.col("first")[self.time]}
            )
            .select(
                "*",
                F.lag("last").over(window).alias("_carried"),
                F.lag(partial_index, default=0).over(window).alias("_piece_before"),
            )
            .withColumn("run", F.sum(increment).over(window))
        )

    def _with_slice_facts(
        self, df: DataFrame, summarize_buckets: Callable[["Runs", DataFrame], DataFrame]
    ) -> DataFrame:
        """Bucket the rows and join them to one summary row per bucket, without reshuffling them.

        A null-safe join would shuffle, so null keys are encoded as flags and restored afterwards.
        """
        flag_cols = {key: f"_has_{key}" for key in self.keys}
        null_safe_rule = replace(self, keys=(*self.keys, *flag_cols.values()))
        df = df.withColumns({flag: F.isnotnull(key) for key, flag in flag_cols.items()})
        bucketed_df = null_safe_rule._cut(df.fillna("", list(self.keys)))
        joined_df = bucketed_df.join(
            summarize_buckets(null_safe_rule, bucketed_df).hint("merge"),
            [*null_safe_rule.keys, "_slice"],
        )
        return joined_df.withColumns(
            {key: F.when(F.col(flag_cols[key]), F.col(key)) for key in flag_cols}
        )

    def _openings(self, bucketed_df: DataFrame) -> DataFrame:
        """Return each bucket's first run number and the last row of the preceding bucket."""
        key_window = Window.partitionBy(*self.keys).orderBy("_slice")
        new_run_count = self._starts(F.col("_carried"), F.col("first")).cast(
            "long"
        ) + F.col("_cuts")
        return (
            bucketed_df.groupBy(*self.keys, "_slice")
            .agg(*self.aggregates({}), F.max("_piece").alias("_cuts"))
            .withColumn("_carried", F.lag("last").over(key_window))
            .withColumn(
                "_first_run", F.sum(new_run_count).over(key_window) - F.col("_cuts")
            )
        )

    def _kept_runs(self, bucketed_df: DataFrame, keep: Column) -> DataFrame:
        """Return a map per bucket from each retained partial run to its full run's summary."""
        run_window = Window.partitionBy(*self.keys, "_apart", "run")
        entry = F.struct("_piece", F.struct("run", *_SUMMARY_AGGREGATES, "_carried"))
        return (
            self._number(self._pieces(bucketed_df, {}, keep), numbered=True)
            .withColumns(
                {
                    name: merge_fn(name).over(run_window)
                    for name, merge_fn in _SUMMARY_AGGREGATES.items()
                }
            )
            .filter(keep)
            .groupBy(*self.keys, "_slice")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("_runs"))
        )
