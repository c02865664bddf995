"""Test the URL trie against brute-force rule matching, using synthetic URLs."""

import random

import pyarrow as pa
import pytest

from playlog.definitions import load_definition
from playlog.llm.queries import URL_RULES, url_verdicts
from playlog.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from tests.llm.texts import documents
from tests.support import assert_same_table, collect_rows, run_sql

PAGES = pa.schema({"url": pa.string(), "Verdict": pa.int64(), "host": pa.int64()})


def collect_verdicts(spark, urls: list, *args, **kwargs) -> list[tuple]:
    result_df = apply_url_rules(
        documents(spark, [(url,) for url in urls], PAGES), *args, **kwargs
    )
    return collect_rows(result_df.select("host", "path", "rule", "verdict"))


def test_url_verdicts_match_sql_definition(spark, sample_tables):
    expected = run_sql(load_definition("url_verdicts"), sample_tables)
    assert_same_table(url_verdicts(spark, sample_tables), expected)


def test_example_urls_get_expected_verdicts(spark):
    cases = {
        "http://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "s://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://anexample.com/en/": ("anexample.com", "/en/", "com/", ALLOW),
        "http://example.com?to=http://net/es/": ("example.com", "", None, ALLOW),
        "http://net/fr/\n": ("net", "/fr/\n", "net/fr/", BLOCK),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert collect_verdicts(spark, [*cases, *cases], URL_RULES) == 2 * list(
        cases.values()
    )


@pytest.mark.parametrize("trie_chars", [10**6, 100])
def test_longest_match_wins_regardless_of_trie_size(spark, trie_chars):
    rng = random.Random(1)

    def random_host_and_path(max_segments: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_segments)))
        return host, "".join(
            rng.choices(["/", "/a", "/ab"], k=rng.randint(0, max_segments))
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *random_host_and_path(3)) for _ in range(60)
    ]
    url_parts = [
        *(random_host_and_path(4) for _ in range(500)),
        ("a." * 50_000 + "a", "/a" * 50_000),
    ]
    expected = []
    for host, path in url_parts:
        matches = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        *_, verdict, rule_name = max(matches, default=(BLOCK, None))
        expected.append((host, path, rule_name, verdict))
    urls = [f"http://{host}{path}" for host, path in url_parts]
    assert collect_verdicts(spark, urls, rules, BLOCK, trie_chars) == expected


def test_handles_empty_rules_and_empty_input(spark):
    assert collect_verdicts(spark, ["http://a/"], []) == [("a", "/", None, ALLOW)]
    assert collect_verdicts(spark, [], URL_RULES) == []


def test_rejects_malformed_rules(spark):
    for rule in (Rule("deny", "com"), Rule(BLOCK, "com/a"), Rule(BLOCK, "com", "a")):
        with pytest.raises(ValueError):
            collect_verdicts(spark, [], [rule])
