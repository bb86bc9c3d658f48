"""Test the generic operators against brute-force results on multi-partition data."""

from collections import defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from lotflow.operators import ordering
from lotflow.operators.clipping import sigma_clip
from lotflow.operators.components import group_by_shared_tokens
from lotflow.operators.edits import join_within_one_edit, with_edit_keys
from lotflow.operators.joins import asof_join_before_day, lookup_join
from lotflow.operators.set_similarity import find_similar_sets
from lotflow.operators.unions import union_merge_schemas, union_to_schema
from lotflow.prices.scrapes import scrape_stats
from lotflow.schemas import DATE, LONG, TEXT, build_schema
from lotflow.sources.inputs import create_literal_df
from tests.by_hand import reference_sigma_clip
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_partitions")

WORDS = [
    "".join(letters)
    for size in range(5)
    for letters in product("a\U0001f697", repeat=size)
]


@pytest.fixture
def frame(spark):
    return lambda rows, **columns: create_literal_df(
        spark, rows, build_schema(**columns)
    )


def group_rows(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


def within_one_edit(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_lookup_join_matches_null_keys_only_when_enabled(frame):
    df = frame([("a",), (None,)], k=TEXT)
    lookup_df = frame([("a", 1), (None, 2)], k=TEXT, v=LONG)
    assert_rows_equal(lookup_join(df, lookup_df, "k"), [("a", 1), (None, None)])
    assert_rows_equal(
        lookup_join(df, lookup_df, "k", match_nulls=True), [("a", 1), (None, 2)]
    )


def test_asof_join_matches_only_events_from_earlier_days(frame):
    days = [date(2025, 1, day) for day in (1, 2, 9)]
    events = [("a", days[0], 1), ("a", days[0], 2), ("a", days[1], 3)]
    events_df = frame(events, k=TEXT, on=DATE, v=LONG)
    df = frame([*[("a", day) for day in days], (None, days[2])], k=TEXT, day=DATE)
    joined_df = asof_join_before_day(df, "day", events_df, col("on"), ["k"], ["v"])
    assert_rows_equal(
        joined_df.drop("day"), [("a", None), ("a", 2), ("a", 3), (None, None)]
    )


def test_unions_enforce_or_merge_schemas(frame):
    dfs = [frame([(1, "x")], a=LONG, b=TEXT), frame([("y", 2)], c=TEXT, a=LONG)]
    assert_rows_equal(
        union_to_schema(dfs, build_schema(b=TEXT, a=LONG)), [("x", 1), (None, 2)]
    )
    assert_rows_equal(union_merge_schemas(dfs), [(1, "x", None), (2, None, "y")])


def test_row_numbers_are_contiguous_across_partitions(frame):
    values = Random(1).sample(range(10_000), 500)
    numbered_df = ordering.with_row_number(
        frame([(v,) for v in values], v=LONG), [desc("v")], "n"
    )
    assert_rows_equal(
        numbered_df,
        [(v, n) for n, v in enumerate(sorted(values, reverse=True), start=1)],
    )


def test_running_totals_carry_over_between_blocks(frame):
    rng = Random(2)
    positions = range(-ordering.POSITIONS_PER_BLOCK, 4 * ordering.POSITIONS_PER_BLOCK)
    rows = [
        (key, pos, rng.randrange(9))
        for key in "ab"
        for pos in rng.sample(positions, 40)
    ]
    expected = [
        (*row, sum(v for k, pos, v in rows if k == row[0] and pos < row[1]))
        for row in rows
    ]
    sums_df = ordering.with_preceding_sum_by_key(
        frame(rows, k=TEXT, at=LONG, v=LONG), "k", "at", "v", "before"
    )
    assert_rows_equal(sums_df, expected)


def test_connected_components_handle_long_chains_and_skewed_tokens(frame, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    nodes = Random(4).sample(range(1000), 700)
    chain = nodes[:300]
    clique = nodes[300:690]
    isolated = nodes[690:]
    memberships = [
        (node, i + offset) for i, node in enumerate(chain) for offset in (0, 1)
    ]
    memberships += [(node, -1) for node in clique] + [
        (node, 5000 + node) for node in isolated
    ]
    components_df = group_by_shared_tokens(
        frame(memberships, node=LONG, token=LONG), "node", "token"
    )
    expected = [
        (n, min(group)) for group in (chain, clique) for n in group if n != min(group)
    ]
    assert_rows_equal(components_df, expected)


def test_strings_share_edit_key_iff_within_one_edit(frame):
    keys = group_rows(
        with_edit_keys(frame([(w,) for w in WORDS], w=TEXT), "w", "key").collect()
    )
    for left, right in combinations(WORDS, 2):
        assert bool(set(keys[left]) & set(keys[right])) == within_one_edit(left, right)


def test_edit_distance_join_returns_each_matching_pair_once(frame):
    words_df = frame([(w,) for w in WORDS], probe=TEXT)
    joined_df = join_within_one_edit(
        words_df, "probe", words_df.toDF("target"), "target"
    )
    assert_rows_equal(
        joined_df,
        [(a, b, int(a != b)) for a in WORDS for b in WORDS if within_one_edit(a, b)],
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_find_similar_sets_matches_brute_force_jaccard(frame, threshold):
    rng = Random(5)
    base_sets = [rng.sample(range(60), rng.randrange(1, 25)) for _ in range(12)]
    sets = {
        set_id: {m for m in rng.choice(base_sets) if rng.random() < 0.92}
        | set(rng.choice([[], [99], [99, 100 + set_id]]))
        for set_id in range(90)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= max(3, threshold * len(sets[a] | sets[b]))
    ]
    df = frame(
        [(set_id, m) for set_id, members in sets.items() for m in members] * 2,
        o=LONG,
        m=LONG,
    )
    assert expected
    assert_rows_equal(
        find_similar_sets(df, "o", "m", threshold, min_shared=3), expected
    )


@pytest.mark.parametrize("range_bits", [3, 15])
def test_sigma_clip_is_exact_regardless_of_range_bits(frame, range_bits):
    rng = Random(6)
    groups = {
        "single": [5],
        "exactly three deviations": [100] * 9 + [110],
        "just beyond": [100] * 10 + [110],
        "many cuts": [1] * 30 + [10**power for power in range(1, 19)],
        "huge and close": [2**62 + rng.randrange(9) for _ in range(40)] + [2**62 + 500],
        "heavy tails": [int(rng.gauss(0, 1) ** 3 * 1000) for _ in range(120)],
    }
    df = frame(
        [(key, v) for key, values in groups.items() for v in values], k=TEXT, v=LONG
    )
    expected = [(key, *reference_sigma_clip(values)) for key, values in groups.items()]
    assert_rows_equal(sigma_clip(df, ["k"], "v", range_bits=range_bits), expected)
