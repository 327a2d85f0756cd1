"""Tests comparing the URL trie with brute-force rule matching."""

import random

import pytest

from skyledger.llm.url_filter import apply_url_rules
from tests.builders import table, values

RULES_SCHEMA = "action string, host string, path string"


@pytest.mark.parametrize("max_trie_chars", [10_000, 200])
def test_longest_matching_rule_takes_precedence(spark, max_trie_chars):
    rng = random.Random(4)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))

    def random_path() -> str:
        return "".join(["/", *rng.choices("/xy", k=5)][: rng.randint(0, 6)])

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(80)
    ]
    urls = [(random_host(), random_path()) for _ in range(500)]

    def match_url(url_host: str, url_path: str) -> tuple:
        matches = [
            (len(host), len(path), action, host + path)
            for action, host, path in rules
            if f".{url_host}".endswith(f".{host}") and url_path.startswith(path)
        ]
        return max(matches)[2:] if matches else ("block", None)

    rows = [(n, f"x://{host.upper()}{path}?/x") for n, (host, path) in enumerate(urls)]
    pages = table(spark, rows, "n int, url string")
    rules_df = table(spark, rules, RULES_SCHEMA)
    result = apply_url_rules(
        pages, rules_df, default="block", max_trie_chars=max_trie_chars
    )
    assert values(result, "n", "verdict", "rule") == [
        (n, *match_url(*u)) for n, u in enumerate(urls)
    ]


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("allow", "Tie.example", None),
        ("block", "tie.example", ""),
        ("block", None, "/"),
    ]
    rules = table(
        spark, [*rules, (None, "example", "/"), ("block", "", "")], RULES_SCHEMA
    )
    urls = [
        None,
        "tie.example/",
        "x://me@tie.example.:80/",
        "x://tie.example/" + "a/" * 100_000,
    ]
    pages = table(
        spark, [(url, 1, 2) for url in urls * 2], "url string, rule int, _match int"
    )

    def get_verdicts(rules, **options) -> list[str]:
        return [
            row.verdict for row in apply_url_rules(pages, rules, **options).collect()
        ]

    assert get_verdicts(rules) == ["allow", "allow", "allow", "block"] * 2
    assert (
        get_verdicts(rules, bare_hosts=True) == ["allow", "allow", "block", "block"] * 2
    )
    assert get_verdicts(rules.limit(0)) == ["allow"] * 8
    first = apply_url_rules(pages, rules).first()
    assert (first.host, first.path, first.rule, first["_match"]) == ("", "", None, 2)
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
    with pytest.raises(ValueError):
        apply_url_rules(pages, table(spark, [("deny", "example", "/")], RULES_SCHEMA))
