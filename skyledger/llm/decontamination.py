"""Benchmark decontamination using an Aho-Corasick automaton (Aho and Corasick, 1975).

Questions, answers and documents share one normalisation: A-Z is lower-cased, and every
non-alphanumeric ASCII character is a word delimiter. All benchmark word n-grams are compiled into
an automaton that scans each document once. Matches are mapped back to offsets in the original text.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.automaton import Matches, WindowAutomaton, word_counts
from skyledger.llm.batches import iter_text_chunks, iter_utf8_values
from skyledger.llm.frames import (
    Matcher,
    add_struct_fields,
    match_in_passes,
    unique_column_name,
)

_SCAN_CHUNK_BYTES = 2 << 20
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    max_automaton_chars: int = 8_000_000,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark.

    An n-gram is ``window`` consecutive words from one of an item's texts, such as its question or
    answer. A shorter text with at least one word counts as a single n-gram. Adds ``n_words``,
    ``n_hit`` (words covered by a match), ``items`` (matched item ids, as sorted strings) and
    ``spans`` (zero-based, end-exclusive code point offsets, with overlapping matches merged).

    Null text is treated as empty in both inputs, and a null item id becomes the empty string.
    Duplicate items count once, and an empty benchmark produces no matches.

    An automaton needs about 25 bytes per benchmark character. A benchmark larger than
    ``max_automaton_chars`` is split across several automata, one scan each, with the same result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        F.coalesce(F.col(item_id_column).cast("string"), F.lit("")).alias("item"),
        F.explode(F.array(*item_text_columns)).alias("passage"),
    ).where(F.col("passage") != "")
    text = F.col(text_column).cast("string")
    result_type = from_arrow_type(_CONTAMINATION_TYPE)

    def search(shard: list[Row], previous_hits: Column) -> Column:
        passages = _tokenize(row.passage.encode(errors="replace") for row in shard)
        scanner = WindowAutomaton(passages, window), [row.item for row in shard]
        broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)

        @F.arrow_udf(result_type)
        def scan(texts: pa.Array, hits: pa.Array) -> pa.Array:
            return pa.array(
                _scan_texts(*broadcast_scanner.value, texts, hits), _CONTAMINATION_TYPE
            )

        return scan(text, previous_hits)

    matcher = Matcher(text, search, result_type, lambda result: result["n_hit"] > 0)
    result_column = unique_column_name(docs, "found")
    size = F.length("item") + F.length("passage")
    matched = match_in_passes(
        docs, result_column, matcher, items, size, max_automaton_chars
    )
    return add_struct_fields(matched, F.col(result_column)).drop(result_column)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Return the rows with no ``find_contamination`` match, preserving the input columns."""
    packed = docs.select(F.struct("*").alias("row"))
    annotated = find_contamination(
        packed, benchmark, text_column=f"row.{text_column}", **options
    )
    return annotated.where(F.col("n_hit") == 0).select("row.*")


def _tokenize(texts: Iterable[bytes]) -> pa.ListArray:
    """Split each text into normalised words, returning null for texts with no words."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE).strip() or None for text in texts
    ]
    return pc.ascii_split_whitespace(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )


def _scan_texts(
    automaton: WindowAutomaton,
    item_ids: list[str],
    texts: pa.Array,
    previous_hits: pa.Array,
) -> Iterator[dict]:
    for chunk in iter_text_chunks(texts, _SCAN_CHUNK_BYTES):
        raw_texts = list(iter_utf8_values(texts[chunk]))
        words = _tokenize(raw_texts)
        matches_by_row = dict(automaton.scan(words))
        rows = zip(
            raw_texts, word_counts(words).tolist(), previous_hits[chunk].to_pylist()
        )
        for index, (raw_text, n_words, hits) in enumerate(rows):
            if index not in matches_by_row and not hits:
                yield {"n_words": n_words, "n_hit": 0, "items": [], "spans": []}
                continue
            offsets = _word_offsets(raw_text)
            hits = hits or []
            if matches := matches_by_row.get(index):
                items = [
                    item_ids[passage] for passage in automaton.passages_of(matches)
                ]
                hits.append(
                    {"items": items, "spans": _matches_to_spans(matches, offsets)}
                )
            yield _combine_hits(hits, offsets)


def _word_offsets(text: bytes) -> np.ndarray:
    """Return the start and end code point offsets of each word in the original text."""
    words = _WORD_PATTERN.finditer(text.decode(errors="replace"))
    return np.fromiter((word.span() for word in words), (np.int64, 2))


def _matches_to_spans(matches: Matches, offsets: np.ndarray) -> Iterator[dict]:
    starts = offsets[matches.starts, 0].tolist()
    ends = offsets[matches.stops - 1, 1].tolist()
    return ({"start": start, "end": end} for start, end in zip(starts, ends))


def _combine_hits(hits: list[dict], offsets: np.ndarray) -> dict:
    spans = _merge_spans(
        [(span["start"], span["end"]) for hit in hits for span in hit["spans"]]
    )
    return {
        "n_words": len(offsets),
        "n_hit": int(np.diff(np.searchsorted(offsets[:, 0], spans)).sum()),
        "items": sorted({item for hit in hits for item in hit["items"]}),
        "spans": [{"start": start, "end": end} for start, end in spans],
    }


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
