"""Tests for source mixing: target sizes, epochs, weighted sampling and edge cases."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.mixing import MixConfig, mix_sources, plan_mix, add_source_targets
from tests.builders import table, values
from tests.llm.corpus import read_rows

WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_from_capped_sources(spark):
    rows = [
        ("a", 10, 3.0),
        ("b", 110, 2.0),
        ("c", 880, 1.0),
        ("d", 0, 1.0),
        ("e", 0, 0.0),
    ]
    sources = table(spark, rows, "source string, source_size long, weight double")
    assert values(add_source_targets(sources), "target") == pytest.approx(
        [0, 0, 30, 330, 640]
    )
    assert values(add_source_targets(sources, share=9), "target") == [
        0,
        0,
        30,
        330,
        2640,
    ]


def test_sampled_size_is_close_to_target_per_source(spark, corpus_dir):
    docs = {row["doc_id"]: row for row in read_rows(corpus_dir, "documents")}
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, corpus_dir).collect():
        assert row.size == len((docs[row.doc_id]["text"] or "").encode().split())
        by_source[docs.pop(row.doc_id)["source"]].append(row)
    assert not docs

    targets_per_weight = set()
    for i, source in enumerate([*sorted(by_source.keys() - {None}), None]):
        rows = by_source[source]
        size, target = rows[0].source_size, rows[0].target
        assert size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert {row.copies - target // size for row in rows if row.size} <= {0, 1}
        assert max(row.copies for row in rows) <= 3
        targets_per_weight |= (
            {round(target / (i % 3 + 1), 6)} if target < 3 * size else set()
        )
    assert len(targets_per_weight) == 1
    sources = [rows[0] for rows in by_source.values()]
    assert sum(row.target for row in sources) == pytest.approx(
        sum(r.source_size for r in sources)
    )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'web' AS source", "1 + id % 2 * 2 AS q"
    )
    config = MixConfig(
        table(spark, [("web", 1.0)], WEIGHTS_SCHEMA), F.lit(5), F.col("q"), share=0.05
    )
    doc_ids = values(mix_sources(docs, config), "doc_id")
    assert len(doc_ids) == 1000
    assert sum(doc_id % 2 for doc_id in doc_ids) == pytest.approx(750, abs=45)
    assert (
        values(plan_mix(docs.repartition(5), config).filter("copies = 1"), "doc_id")
        == doc_ids
    )


def test_handles_null_duplicate_and_invalid_rows(spark):
    rows = [(1, None, 4, None), (1, None, 4, None), (None, None, 2, float("nan"))]
    rows += [
        (2, None, None, 1.0),
        (3, None, -1, float("inf")),
        (4, "unlisted", 10, 0.0),
    ]
    schema = "doc_id long, source string, size long, _draw double"
    weights = table(
        spark,
        [(None, 1.0), (None, 1.0), ("absent", 5.0), ("unlisted", None)],
        WEIGHTS_SCHEMA,
    )
    docs = table(spark, rows, schema)
    config = MixConfig(weights, F.col("size"), F.col("_draw"))
    mixed = mix_sources(docs, config)
    assert mixed.columns == docs.columns
    assert Counter(values(mixed, "doc_id")) == {1: 4, None: 2}
    assert plan_mix(docs.limit(0), config).isEmpty()
