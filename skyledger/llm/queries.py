"""Predefined corpus queries, each applying one operator to a full table in a data directory.

The directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Queries expressible in SQL are paired with an equivalent DuckDB statement.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import class_lm, jaccard, mixing, mtree, sharding, toxicity, warc
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.frames import add_row_index
from skyledger.llm.html_extraction import bootstrap_extractor, extract_main_text
from skyledger.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from skyledger.runtime import create_local_df, new_temp_path

SHARD_COUNT = 40

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, holding out a third of the labels for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return toxicity.train_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    )


def build_rotating_mix_config(docs: DataFrame) -> mixing.MixConfig:
    """Build a corpus-sized mix config whose source weights cycle through 1, 2, 3 in name order."""
    sources = add_row_index(
        docs.select("source").distinct(), "position", F.asc_nulls_last("source")
    )
    weights = sources.withColumn("weight", F.col("position") % 3 + 1.0)
    text = F.col("text")
    return mixing.MixConfig(
        weights, mixing.word_count(text), mixing.prose_quality(text)
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back through the index, and return record metadata."""
    pages = read_table(spark, data_dir, "pages")
    index = warc.write_archive(pages, new_temp_path(spark, "archive"))
    return warc.read_pages(index, index).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = toxicity.toxicity_score(
        F.col("text"), train_toxicity_model(spark, data_dir)
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", _in_fold(1, of=3).alias("held_out"), score.alias("score"))
        .withColumn(
            "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
        )
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, bootstrap_extractor(pages), separator=" ")
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    model = class_lm.train_class_model(docs.filter(~held_out))
    return class_lm.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split
    WHERE item IS NOT NULL AND len(words) > 0
), places AS (
    SELECT doc_id, item, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS start
    FROM split
), following AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, item ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM places
), runs AS (
    SELECT doc_id, item, width, start, string_split(ten, ' ')[:width] AS run
    FROM following JOIN widths
        ON start + width - 1 <= n_words AND (item IS NULL OR width = least(n_words, 10))
), hits AS (
    SELECT d.doc_id, b.item, unnest(range(d.start, d.start + d.width)) AS place
    FROM runs d JOIN runs b ON d.run = b.run AND d.item IS NULL AND b.item IS NOT NULL
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id) WHERE item IS NULL
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under ``build_rotating_mix_config``."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = mixing.plan_mix(docs, build_rotating_mix_config(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


URL_VERDICTS_SQL = f"""
WITH rules(action, rule_host, rule_path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(action, 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` and return each page's allow/block verdict and matching rule."""
    rules = create_local_df(spark, URL_RULES, "action string, host string, path string")
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count grew by one."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = sharding.shard_for_key(F.col("doc_id"), SHARD_COUNT + 1)
    return sharding.assign_shards(records, SHARD_COUNT).withColumn(
        "grown_shard", new_shard
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by fixed-point inner product for each id divisible by 100."""

    def to_fixed_point(component: Column) -> Column:
        component = component.cast("double")
        return F.when(F.abs(component) < float("inf"), F.floor(1024 * component))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("embedding")
    )
    return mtree.search(
        mtree.build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS start
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM places QUALIFY start <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT here, there FROM common JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
