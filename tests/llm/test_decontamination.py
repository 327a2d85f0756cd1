"""Tests for benchmark decontamination: n-gram matches, span offsets and split automata."""

import random

from skyledger.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import table, values
from tests.llm.corpus import documents, prose

ITEMS_SCHEMA = "item_id long, text string"


def test_span_offsets_refer_to_original_text(spark):
    items = [
        (10, "What is the capital of Perú?", "It is Lima."),
        (9, None, "it is LIMA"),
    ]
    benchmark = table(spark, items, "item_id long, question string, answer string")
    text = "😀 Quiz:  WHAT is\nthe capital—no, (the capital of Perú)... it_is: lima; it is limanic"
    docs = documents(spark, [text], items="replaced", _found="kept")
    row = find_contamination(
        docs, benchmark, 3, item_text_columns=("question", "answer")
    ).first()
    spans = [text[span.start : span.end] for span in row.spans]
    assert spans == ["WHAT is\nthe", "the capital of Perú", "it_is: lima"]
    assert (row.n_words, row.n_hit, row["items"]) == (16, 10, ["10", "9"])
    assert row["_found"] == "kept"


def test_single_and_split_automata_match_brute_force(spark):
    rng = random.Random(2)
    items = [(n % 9, prose(n, rng.randint(2, 9), 6)) for n in range(12)]
    texts = [prose(100 + n, rng.randint(0, 40), 6) for n in range(60)]

    def compute_expected(words: list[str]) -> tuple[int, list[str]]:
        matched_positions, matched_item_ids = set(), set()
        for item_id, item in items:
            width = min(4, len(item))
            ngrams = [item[n : n + width] for n in range(len(item) - width + 1)]
            for start in range(len(words)):
                if words[start : start + width] in ngrams:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids.add(str(item_id))
        return len(matched_positions), sorted(matched_item_ids)

    docs = documents(spark, map(" ".join, texts))
    benchmark = table(
        spark, [(item_id, " ".join(item)) for item_id, item in items], ITEMS_SCHEMA
    )
    single_df = find_contamination(docs, benchmark, 4)
    assert values(single_df, "doc_id", "n_hit", "items") == [
        (n, *compute_expected(words)) for n, words in enumerate(texts)
    ]
    split_df = find_contamination(docs, benchmark, 4, max_automaton_chars=80)
    assert sorted(split_df.collect()) == sorted(single_df.collect())


def test_handles_edge_case_rows_and_empty_inputs(spark):
    item_text = " ".join(prose(1, 10))
    filler = " ".join(prose(2, 200_000))
    benchmark = table(
        spark,
        [(None, item_text), (None, item_text), (1, None), (2, "?!")],
        ITEMS_SCHEMA,
    )
    texts = [
        None,
        "",
        (None, item_text),
        f"{filler} {item_text}",
        filler,
        item_text[:-1],
        (1, ""),
    ]
    docs = documents(spark, texts, n_hit="kept", row="too")
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "n_hit") == [(n, "kept") for n in (0, 1, 1, 4, 5)]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
