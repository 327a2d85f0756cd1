"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source gets a token budget, which is first filled with as many full epochs as fit. To fill the
remainder, documents are sorted by an exponential variate divided by their quality weight, which is
equivalent to weighted sampling without replacement, and selected until the budget is reached.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    add_exclusive_prefix_sum,
    hash_exponential,
    unique_column_name,
)
from skyledger.runtime import broadcast_if_small, materialize, materialize_to_parquet

# Sort keys are on a log scale, and any unit interval contains at most 37% of a source.
_BUCKETS_PER_UNIT = 512
_LEAST_QUALITY, _GREATEST_QUALITY = 1e-30, 1e30


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` has the columns ``source`` and ``weight``. Null is a valid source. Duplicate entries
    for a source are summed, and a source without a positive weight is excluded. The target size is
    ``share`` times the total size of all documents, with at most ``max_epochs`` epochs per source.
    ``size`` and ``quality`` are per-document column expressions. A null or negative size is treated
    as 0, and a document with null, NaN or non-positive quality is sampled last within its source.
    """

    weights: DataFrame
    size: Column
    quality: Column
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def prose_quality(text: Column) -> Column:
    """Return a quality weight: 1 for plain prose, falling to 0.5 when 5% of the bytes are markup."""
    symbol_count = F.regexp_count(text, F.lit(r"[#$%&*<=>\\^{|}~]"))
    return 1 / (1 + 20 * symbol_count / F.greatest(F.octet_length(text), F.lit(1)))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's id, ``size`` and ``copies`` in the mix, plus its source's size and ``target``.

    Documents are never split, so a source misses its target by at most half the size of the document
    at the cutoff. Documents of size 0 are never selected. Rows that tie on id and quality are
    selected or skipped together, and the result is deterministic. Empty input returns an empty plan.
    """
    draws = materialize_to_parquet(
        docs.select(F.col(config.id_column).alias("id"), _draw(config).alias("draw"))
    )
    planned = _join_budgets(
        draws, "draw", _compute_source_budgets(draws.select("draw.*"), config), "budget"
    )
    return planned.select(
        F.col("id").alias(config.id_column),
        "draw.size",
        "budget.source_size",
        "budget.target",
        _copy_count(F.col("draw"), F.col("budget")).alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row once per copy with columns unchanged.

    Only sizes and sampling keys are sorted. The full documents are joined to one budget row per source.
    """
    budgets = _compute_source_budgets(
        materialize_to_parquet(
            docs.select(_draw(config).alias("draw")).select("draw.*")
        ),
        config,
    )
    draw_column, budget_column, copy_column = (
        unique_column_name(docs, name) for name in ("draw", "budget", "copy")
    )
    planned = _join_budgets(
        docs.withColumn(draw_column, _draw(config)), draw_column, budgets, budget_column
    )
    copies = F.array_repeat(
        F.lit(0), _copy_count(F.col(draw_column), F.col(budget_column))
    )
    return planned.withColumn(copy_column, F.explode(copies)).drop(
        draw_column, budget_column, copy_column
    )


def add_source_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add a ``target`` column to a DataFrame with ``source_size`` and ``weight`` columns.

    Allocates ``share`` of the total size across sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed until none exceeds its cap.
    """
    weight = F.col("weight")
    cap = max_epochs * F.col("source_size")
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= scale * weight)
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            share * F.sum("source_size") - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), scale * weight)
            )
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_capped_count = capped_count


def _draw(config: MixConfig) -> Column:
    quality = F.greatest(
        F.nanvl(config.quality.cast("double"), F.lit(0.0)), F.lit(_LEAST_QUALITY)
    )
    exponential_draw = hash_exponential(
        F.col(config.id_column).cast("string"), F.lit(config.seed)
    )
    return F.struct(
        F.col(config.source_column).alias("source"),
        F.greatest(config.size.cast("long"), F.lit(0)).alias("size"),
        F.ln(exponential_draw / F.least(quality, F.lit(_GREATEST_QUALITY))).alias(
            "key"
        ),
    )


def _compute_source_budgets(draws: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and partial-epoch cutoff ``last_key``."""
    valid_weights = config.weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
    sources = materialize(
        draws.select("source", "size", F.lit(0.0).alias("weight"))
        .union(valid_weights.select("source", F.lit(0), "weight"))
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
    )
    targets = add_source_targets(sources, config.share, config.max_epochs).withColumn(
        "epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    )
    key, size = F.col("key"), F.col("size")
    ranked = add_exclusive_prefix_sum(
        draws.groupBy(F.col("source").alias("origin"), key).agg(
            F.sum(size).alias("size")
        ),
        "before",
        size,
        group=F.col("origin"),
        bucket=F.floor(key * _BUCKETS_PER_UNIT),
        order=key,
    )
    remaining_budget = F.col("target") - F.col("epochs") * F.col("source_size")
    return (
        ranked.join(
            broadcast_if_small(targets), F.col("origin").eqNullSafe(F.col("source"))
        )
        .groupBy("source", "source_size", "target", "epochs")
        .agg(
            F.max(F.when(F.col("before") + size / 2 < remaining_budget, key)).alias(
                "last_key"
            )
        )
    )


def _join_budgets(
    df: DataFrame, draw_column: str, budgets: DataFrame, budget_column: str
) -> DataFrame:
    budget_structs = broadcast_if_small(
        budgets.select(F.struct("*").alias(budget_column))
    )
    return df.join(
        budget_structs,
        F.col(draw_column)["source"].eqNullSafe(F.col(budget_column)["source"]),
    )


def _copy_count(draw: Column, budget: Column) -> Column:
    sampled = F.when(draw["key"] <= budget["last_key"], 1).otherwise(0)
    return F.when(draw["size"] > 0, budget["epochs"] + sampled).otherwise(0).cast("int")
