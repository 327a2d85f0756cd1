"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and a data directory containing its training or
reference tables. Intermediate results are materialized as Parquet in the shared directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.mixing import mix_sources
from skyledger.llm.queries import (
    SHARD_COUNT,
    read_table,
    build_rotating_mix_config,
    train_toxicity_model,
)
from skyledger.llm.sharding import assign_shards, write_shards
from skyledger.llm.toxicity import drop_toxic
from skyledger.runtime import build_session, materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_sources(docs, build_rotating_mix_config(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a shuffled position within that shard."""
    return assign_shards(docs, SHARD_COUNT)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
