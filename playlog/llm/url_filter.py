"""URL allowlist and blocklist matching using a trie of reversed host labels and path segments."""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    ifnull,
    lit,
    regexp_extract,
    translate,
)

from playlog.llm.arrays import to_struct_array

ALLOW, BLOCK = "allow", "block"

# Maximum total rule length per trie. Larger rule sets are split across several broadcast tries.
TRIE_CHARS = 2**23

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# A trie node maps edges to child nodes. Only path edges end in a slash, so they cannot collide
# with host labels. This key holds the node's rules, indexed by their trailing partial segment.
_RULES_KEY = None


class Rule(NamedTuple):
    """A verdict for a host and all its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    rows: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    max_trie_chars: int = TRIE_CHARS,
) -> DataFrame:
    """Add the `host`, `path`, best matching `rule` and `verdict` for each row's `url`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased and any
    port or username retained; the path continues up to `?` or `#`. A null URL, or one without
    `://`, has an empty host and path.

    The longest matching rule (host plus path) takes precedence. Ties go to the longer host, then
    to block rules. If no rule matches, `rule` is null and `default` applies. Rows are evaluated
    independently, and existing columns with the four output names are overwritten.
    """
    host, path = (
        regexp_extract(ifnull("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    matches = [
        _best_rule(rows, trie, host, path)
        for trie in _build_tries(rules, max_trie_chars)
    ]
    best = array_max(array(*matches))
    verdict = ifnull(best.verdict, lit(_validate_verdict(default)))
    return rows.withColumns(
        {"host": host, "path": path, "rule": best.rule, "verdict": verdict}
    )


def _validate_verdict(verdict: str) -> str:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")
    return verdict


def _build_tries(rules: Iterable[Rule], max_trie_chars: int) -> Iterator[dict]:
    trie, num_chars = {}, 0
    for verdict, host, path in rules:
        if not host or "/" in host or path[:1] not in ("", "/"):
            raise ValueError(f"{host!r} and {path!r} are not a host and a path")
        host = host.translate(_LOWER_CASE)
        name = host + path
        if trie and num_chars + len(name) > max_trie_chars:
            yield trie
            trie, num_chars = {}, 0
        *segments, segment_prefix = path.split("/")
        node, num_chars = trie, num_chars + len(name)
        for edge in (
            *reversed(host.split(".")),
            *(f"{segment}/" for segment in segments),
        ):
            node = node.setdefault(edge, {})
        ranked_rule = (len(name), len(host), _validate_verdict(verdict), name)
        node_rules = node.setdefault(_RULES_KEY, {})
        node_rules[segment_prefix] = max(
            ranked_rule, node_rules.get(segment_prefix, ranked_rule)
        )
    yield trie


def _best_rule(rows: DataFrame, trie: dict, host: Column, path: Column) -> Column:
    """Return the best matching rule in one trie, as a struct that sorts by precedence."""
    broadcast_trie = rows.sparkSession.sparkContext.broadcast(trie)

    @arrow_udf("length long, host_length long, verdict string, rule string")
    def walk_trie(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        best = [
            max(
                _iter_matching_rules(broadcast_trie.value, *url),
                default=(0, 0, None, None),
            )
            for url in urls
        ]
        lengths, host_lengths, verdicts, names = zip(*best)
        return to_struct_array(
            length=pa.array(lengths),
            host_length=pa.array(host_lengths),
            verdict=pa.array(verdicts, pa.string()),
            rule=pa.array(names, pa.string()),
        )

    return walk_trie(host, path)


def _iter_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    host_node, segments = trie, path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        node = host_node
        for segment in segments:
            if rules := node.get(_RULES_KEY):
                yield from _iter_prefix_matches(segment, rules)
            if (node := node.get(f"{segment}/")) is None:
                break


def _iter_prefix_matches(segment: str, rules: dict[str, tuple]) -> Iterator[tuple]:
    """Find rules keyed by a prefix of `segment`, scanning rules or prefixes, whichever is fewer."""
    if len(rules) <= len(segment):
        return (rule for prefix, rule in rules.items() if segment.startswith(prefix))
    prefixes = (segment[:end] for end in range(len(segment) + 1))
    return (rules[prefix] for prefix in prefixes if prefix in rules)
