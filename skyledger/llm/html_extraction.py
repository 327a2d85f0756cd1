"""Main-text extraction using a conditional random field (CRF) over the leaf blocks of a page.

A labelled page is a row of ``html`` and ``labels``, with one label per block returned by
``parse_page`` (true for main text). Labels can come from annotators, from the built-in synthetic
layouts, or from a page's semantic markup.
"""

from collections.abc import Callable
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.batches import iter_text_values
from skyledger.llm.crf import CHAIN_TYPE, ChainModel, fit_crf
from skyledger.llm.frames import deterministic_sample
from skyledger.llm.html_blocks import CONTENT_ROLES, Block, parse_page
from skyledger.llm.html_features import LINK_KINDS, extract_block_features
from skyledger.llm.html_layouts import layout_page
from skyledger.runtime import ensure_min_parallelism, materialize_to_parquet


def label_by_annotation(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Label blocks from ``data-main-text="true"`` attributes; a nested ``"false"`` overrides."""
    return _label_pages(
        pages, html_column, lambda blocks: [block.element.label for block in blocks]
    )


def label_by_markup(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Label the pages that have exactly one ``<article>`` with an ``<h1>``; others get null.

    The main text is that article, excluding link lists and sections with a boilerplate role.
    """
    return _label_pages(pages, html_column, _label_article_blocks)


def generate_synthetic_pages(spark: SparkSession, count: int = 2000) -> DataFrame:
    """Generate labelled pages from the built-in layouts."""

    @F.arrow_udf("string")
    def generate_html(seeds: pa.Array) -> pa.Array:
        return pa.array(map(layout_page, seeds.to_pylist()), pa.string())

    return label_by_annotation(
        spark.range(count).select(generate_html("id").alias("html"))
    )


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 2500, max_page_blocks: int = 500
) -> ChainModel:
    """Fit the model to a reproducible sample of labelled pages.

    The sample has at most ``max_pages`` distinct pages, each of at most ``max_page_blocks`` blocks.
    Pages with null labels are ignored. A model trained on an empty sample extracts nothing.
    """

    @F.arrow_udf(from_arrow_type(CHAIN_TYPE))
    def extract_features(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_block_features(*parse_page(page))
                for page in iter_text_values(pages)
            ],
            CHAIN_TYPE,
        )

    valid_pages = materialize_to_parquet(labelled_pages.select("html", "labels")).where(
        F.size("labels").between(1, max_page_blocks) & F.forall("labels", F.isnotnull)
    )
    sample = ensure_min_parallelism(
        deterministic_sample(valid_pages, F.col("html"), max_pages)
    )
    training_df = sample.select(
        F.xxhash64("html").alias("order"), extract_features("html"), "labels"
    )
    _, features, labels = training_df.toArrow().sort_by("order").columns
    return fit_crf(features.combine_chunks(), labels.combine_chunks(), LINK_KINDS)


def bootstrap_extractor(
    pages: DataFrame, html_column: str = "html", max_corpus_pages: int = 300
) -> ChainModel:
    """Train an extractor for an unlabelled corpus.

    Samples up to ``max_corpus_pages`` pages and adds those that ``label_by_markup`` can label to
    the synthetic pages, so the model also learns corpus-specific CSS class names.
    """
    sample = deterministic_sample(
        pages.select(html_column), F.col(html_column), max_corpus_pages
    )
    labelled_sample = label_by_markup(sample, html_column)
    return train_extractor(
        generate_synthetic_pages(pages.sparkSession).union(labelled_sample)
    )


def extract_main_text(
    pages: DataFrame,
    model: ChainModel,
    html_column: str = "html",
    separator: str = "\n",
) -> DataFrame:
    """Add a ``text`` column with each full page's main blocks, joined in order by ``separator``.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles
    and hidden elements are excluded. Null pages and pages without main text produce an empty
    string. Rows are processed independently, so duplicates are preserved.
    """

    def extract_text(html: str) -> str:
        title, blocks = parse_page(html)
        is_main = model.decode(extract_block_features(title, blocks))
        return separator.join(block.text for block in compress(blocks, is_main))

    @F.arrow_udf("string")
    def extract_text_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(extract_text, iter_text_values(html_batch)), pa.string())

    return pages.withColumn(
        "text", extract_text_batch(F.col(html_column).cast("string"))
    )


def _label_pages(
    pages: DataFrame,
    html_column: str,
    label_fn: Callable[[list[Block]], list[bool] | None],
) -> DataFrame:
    @F.arrow_udf("array<boolean>")
    def label_batch(html_batch: pa.Array) -> pa.Array:
        labels = [
            label_fn(parse_page(html)[1]) for html in iter_text_values(html_batch)
        ]
        return pa.array(labels, pa.list_(pa.bool_()))

    html = F.col(html_column).cast("string")
    return pages.select(html.alias("html"), label_batch(html).alias("labels"))


def _label_article_blocks(blocks: list[Block]) -> list[bool] | None:
    h1_containers = {
        block.element.roles.get("article")
        for block in blocks
        if block.element.tag == "h1"
    }
    articles = [
        element for element in h1_containers if element and element.tag == "article"
    ]
    if len(articles) != 1:
        return None
    article = articles[0]

    def is_main(index: int, block: Block) -> bool:
        nested_roles = {
            role
            for role, element in block.element.roles.items()
            if element.depth > article.depth
        }
        is_prose = nested_roles <= CONTENT_ROLES and block.link_share < 0.8
        return article.holds(index) and (is_prose or block.element.tag == "h1")

    return [is_main(index, block) for index, block in enumerate(blocks)]
