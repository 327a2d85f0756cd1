"""End-to-end pipeline test on a synthetic corpus that exercises every filtering stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import prose


def test_drops_bad_documents_and_shards_clean_documents(spark, tmp_path):
    clean = [prose(seed, 100, vocabulary=300) for seed in range(90)]
    toxic = [[*prose(seed, 99, vocabulary=300), "nitwit"] for seed in range(100, 130)]
    question = prose(200, 12)
    duplicate_or_contaminated = [
        clean[0],
        [*clean[1][:-1], "edited"],
        prose(201, 80) + question,
    ]
    texts = [" ".join(words) for words in clean + toxic + duplicate_or_contaminated] + [
        None
    ]
    ids = list(range(len(texts)))
    # The sources' clean word counts are already 1:2, so mixing samples each document once.
    sources = ["a" if doc_id < 30 else "b" for doc_id in ids]
    tables = {
        "documents": {"doc_id": ids, "text": texts, "source": sources},
        "labels": {"doc_id": ids, "toxic": [int(90 <= doc_id < 120) for doc_id in ids]},
        "benchmark": {"item_id": [0], "text": [" ".join(question)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "source", "shard", "slot"]
    rows = result.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        enumerate(texts[:90])
    )
    assert len({(row.shard, row.slot) for row in rows}) == 90
