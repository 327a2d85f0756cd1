"""Helpers for building synthetic corpora and checking corpus queries against reference SQL."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import table
from tests.comparison import assert_same_table

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


def prose(seed: int, length: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random words. Different seeds produce almost no shared n-grams."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def documents(spark: SparkSession, texts, **extra_columns) -> DataFrame:
    """Build documents from texts (IDs from 0) or ``(id, text)`` pairs, plus constant columns."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    extra_ddl = "".join(f", {name} string" for name in extra_columns)
    rows = [(*row, *extra_columns.values()) for row in rows]
    return table(spark, rows, f"doc_id long, text string{extra_ddl}")


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def assert_matches_corpus_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(query))
    assert expected.num_rows > 0
    assert_same_table(actual_df.toArrow(), expected)


def write_edge_case_corpus(sample_dir: str, folder: Path) -> None:
    """Write the sample tables plus synthetic rows covering each query's edge cases."""
    long_text = " ".join(prose(1, 30_000))
    texts = [
        None,
        "",
        " \t\n",
        "Ünï A\u00a0b",
        "ünï a\u00a0B",
        "ÜNÏ a\u00a0b",
        "Short Item!",
    ]
    texts += ["one two", "ONE\ttwo", long_text, long_text + " more"]
    page = "<article><h1>Twin</h1><p>" + "é" * 40
    urls = [
        None,
        "",
        "example.org/es/",
        "HTTP://A.Example.ORG/es/x?y",
        "x://example.org/es",
    ]
    urls += [
        "x://example.org",
        "x://myexample.org/es/",
        "x://com/de/#://org/",
        "x://org?/",
    ]
    htmls = [None, "", page, page, page, "x" * 99, "x" * 99, "x" * 100, "x" * 100]
    duplicate_vector = [0.125] * 64
    base_id = 1_000_000
    vectors = [duplicate_vector] * 15 + [
        None,
        [None] * 64,
        [float("nan")] * 64,
        [float("inf")] * 64,
    ]
    edge_case_rows = {
        "documents": [
            {"doc_id": base_id + n, "text": text} for n, text in enumerate(texts)
        ],
        "labels": [
            {"doc_id": base_id + n, "toxic": t} for n, t in [(0, 0), (1, None), (-1, 1)]
        ],
        "benchmark": [
            {"item_id": 100 + n, "text": t} for n, t in enumerate([None, "?", texts[6]])
        ],
        "pages": [
            {"page_id": base_id - n, "url": url, "html": html}
            for n, (url, html) in enumerate(zip(urls, htmls, strict=True))
        ],
        "embeddings": [
            {"vec_id": base_id + 50 * n, "embedding": vector}
            for n, vector in enumerate([*vectors, [40.0] * 64, [0.0] * 64])
        ],
    }
    for name, rows in edge_case_rows.items():
        sample = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(combined, folder / f"{name}.parquet")
