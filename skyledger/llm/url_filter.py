"""URL allowlists and blocklists, matched with a trie of reversed host labels and path segments."""

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.batches import iter_text_values
from skyledger.llm.frames import (
    Matcher,
    add_struct_fields,
    match_in_passes,
    unique_column_name,
)

ALLOW, BLOCK = "allow", "block"

# A match is a tuple of these fields, ordered so that the greatest tuple takes precedence.
_MATCH_TYPE = pa.struct(
    {
        "labels": pa.int32(),
        "path_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_NO_MATCH = (0, 0, None, None)

# Sentinel keys that cannot collide with a host label or a path segment, respectively. _PATHS holds
# a host node's path trie. _ENDINGS holds a path node's rules that end in the next segment.
_PATHS, _ENDINGS = ".", "/"


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = False,
    max_trie_chars: int = 4_000_000,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block). A rule matches its host and
    all subdomains if its path is a prefix of the URL's. The longest host takes precedence, then the
    longest path, then block. If nothing matches, the rule is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. ``bare_hosts`` strips
    credentials, port and a trailing dot from the host. Rules without a host or action are ignored,
    a null path matches every path, and duplicate rules count once. Rule sets over ``max_trie_chars``
    characters in total are broadcast as multiple tries, one per pass, with the same result.
    """

    def match_rule_batch(rule_batch: list[Row], previous_matches: Column) -> Column:
        trie = df.sparkSession.sparkContext.broadcast(_build_trie(rule_batch))

        @F.arrow_udf(from_arrow_type(_MATCH_TYPE))
        def find_longest_matches(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            urls = zip(iter_text_values(hosts), iter_text_values(paths))
            return pa.array(
                [_longest_match(trie.value, *url) for url in urls], _MATCH_TYPE
            )

        return F.greatest(
            find_longest_matches("host", "path"), F.array_max(previous_matches)
        )

    host_path = F.concat("host", "path")
    match_column = unique_column_name(df, "match")
    matched = match_in_passes(
        add_struct_fields(df, _parse_host_and_path(F.col(url_column), bare_hosts)),
        match_column,
        Matcher(
            host_path,
            match_rule_batch,
            from_arrow_type(_MATCH_TYPE),
            lambda match: match["labels"] > 0,
        ),
        _normalize_rules(rules),
        F.length(host_path),
        max_trie_chars,
    )
    verdict = F.coalesce(F.col(match_column)["verdict"], F.lit(default))
    return matched.withColumns(
        {"rule": F.col(match_column)["rule"], "verdict": verdict}
    ).drop(match_column)


def _parse_host_and_path(url: Column, bare_hosts: bool) -> Column:
    url = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    if bare_hosts:
        host = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    return F.struct(_lower_ascii(host).alias("host"), path.alias("path"))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return rules.where((F.col("host") != "") & F.col("action").isNotNull()).select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "action",
    )


def _build_trie(rules: list[Row]) -> dict:
    root = {}
    for host, path, action in rules:
        if action not in (ALLOW, BLOCK):
            raise ValueError(
                f"the rule for {host}{path} must allow or block, not {action!r}"
            )
        labels = host.split(".")
        *segments, last_segment = path.split("/")
        node = root
        for key in (*reversed(labels), _PATHS, *segments, _ENDINGS, len(last_segment)):
            node = node.setdefault(key, {})
        match = (len(labels), len(path), action, host + path)
        node[last_segment] = max(match, node.get(last_segment, match))
    return root


def _longest_match(trie: dict, host: str, path: str) -> tuple:
    best = _NO_MATCH
    node = trie
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            break
        if _PATHS in node:
            best = max(best, _longest_path_match(node[_PATHS], segments))
    return best


def _longest_path_match(node: dict, segments: list[str]) -> tuple:
    """Return the longest prefix match in a path trie.

    A rule may end mid-segment, so each node's final segments are looked up by length.
    """
    best = _NO_MATCH
    for segment in segments:
        for length, matches_by_prefix in node.get(_ENDINGS, {}).items():
            best = max(best, matches_by_prefix.get(segment[:length], _NO_MATCH))
        if (node := node.get(segment)) is None:
            break
    return best
