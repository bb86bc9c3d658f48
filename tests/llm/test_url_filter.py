"""Test URL filter verdicts against a brute-force reference. All hosts are synthetic."""

import re
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, shiftright

from lotflow.llm import prefix_sweep, url_filter
from lotflow.llm.prefix_sweep import join_prefix_rules
from lotflow.llm.url_filter import apply_url_rules
from lotflow.sources.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpora import lower_ascii

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def reference_url_filter(pages, rules, default_verdict="allow"):
    rows = []
    for page_id, url in pages:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = lower_ascii(host)
        matches = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        rows.append(
            (
                page_id,
                host,
                path,
                *max(matches, default=(0, 0, None, default_verdict))[2:],
            )
        )
    return rows


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the intermediate DataFrames that the URL filter materializes."""
    captured = []
    for module in (url_filter, prefix_sweep):
        monkeypatch.setattr(
            module, "materialize", lambda df: captured.append(df) or materialize(df)
        )
    return captured


@pytest.mark.parametrize("rows_per_stretch", [1, 7, 256])
def test_applies_longest_matching_rule(frame, many_partitions, rows_per_stretch):
    rng = Random(rows_per_stretch)

    def make_host(max_parts):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_parts))
        )

    def make_path(max_parts):
        return "".join(
            rng.choices(["/", "/a", "b", "\U0010ffff"], k=rng.randint(0, max_parts))
        )

    rules = [
        (make_host(3), make_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    pages = [
        (n, f"http://{make_host(5)}{make_path(5)}{rng.choice(['', '?/a', '#'])}")
        for n in range(900)
    ]
    result_df = apply_url_rules(
        frame(pages, PAGES_SCHEMA),
        frame(rules, RULES_SCHEMA),
        "block",
        rows_per_stretch,
    )
    assert_rows_equal(result_df, reference_url_filter(pages, rules, "block"))


def test_prefix_stack_deeper_than_chunk_size_carries_across_chunks(
    frame, many_partitions
):
    rules_df = frame([("a" * n, n) for n in range(0, 90, 3)], "key string, rule int")
    keys = [("a" * n + suffix, n) for n in range(95) for suffix in ("", "b")]
    points_df = frame(keys, "key string, point int")
    expected = [(n, list(range(0, min(n + 1, 90), 3))) for n in range(95)] * 2
    assert_rows_equal(
        join_prefix_rules(points_df, rules_df, rows_per_stretch=8), expected
    )


def test_handles_edge_case_pages_and_rules(frame):
    long_path = "/x" * 100_000
    urls = [
        None,
        "",
        "site.example/x",
        "://",
        "HTTP://WWW.Site.EXAMPLE/X",
        "a://site.example",
    ]
    urls += [
        "a://site.example:80/x",
        "a://b?c://site.example/x",
        "a://mysite.example/x\n/y",
    ]
    pages = list(
        enumerate([*urls, f"a://É.site.example{long_path}/y", "a://site.example/x#?"])
    )
    raw_pages = [
        (*page, "x")
        for page in [*pages, pages[-1], (4, None), (4, "A"), (None, "a://b/")]
    ]
    rules = [("site.example", "", "allow"), ("example", "/x", "block")]
    rules += [("site.example", long_path, "block")]
    raw_rules = [
        ("SITE.example", None, "allow"),
        *rules[1:],
        *rules[1:],
        ("example", "/x", "allow"),
    ]
    raw_rules += [
        (None, "", "block"),
        ("", "", "block"),
        ("www.site.example", "/", None),
    ]
    result_df = apply_url_rules(
        frame(raw_pages, f"{PAGES_SCHEMA}, host string"),
        frame([(*r, 1) for r in raw_rules], f"{RULES_SCHEMA}, rule int"),
    )
    assert_rows_equal(result_df, reference_url_filter(pages, rules))


def test_handles_empty_tables(frame):
    assert apply_url_rules(
        frame([], PAGES_SCHEMA), frame([("a", "/", "block")], RULES_SCHEMA)
    ).isEmpty()
    result_df = apply_url_rules(
        frame([(1, "a://b/c")], PAGES_SCHEMA), frame([], RULES_SCHEMA)
    )
    assert_rows_equal(result_df, [(1, "b", "/c", None, "allow")])


def test_unknown_verdict_raises(frame):
    with pytest.raises(PySparkException, match="unknown verdict deny"):
        apply_url_rules(
            frame([], PAGES_SCHEMA), frame([("a", "/", "deny")], RULES_SCHEMA)
        )


def test_skewed_url_is_spread_across_tasks_without_python_udfs(
    frame, many_partitions, stored_plans, capsys
):
    pages_df = frame([(n, "a://hot.example/x") for n in range(7000)], PAGES_SCHEMA)
    result_df = apply_url_rules(
        pages_df, frame([("example", "/", "block")], RULES_SCHEMA)
    )
    assert result_df.filter(col("verdict") == "block").count() == 7000
    partition_sizes = (
        stored_plans[-1].groupBy(shiftright("place", 33)).count().collect()
    )
    assert max(size for _, size in partition_sizes) < 2000
    for df in (*stored_plans, result_df):
        df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", capsys.readouterr().out
    )
