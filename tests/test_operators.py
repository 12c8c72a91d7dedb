"""Test the generic operators, mostly against brute-force Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from starloom.operators import changes, constraints, history
from starloom.operators.components import connected_components
from starloom.operators.dedup import deduplicate_by_key, max_row_per_key
from starloom.operators.intervals import (
    blocked_intervals,
    covered_length,
    with_sessions,
)
from starloom.operators.itemsets import frequent_sets
from starloom.operators.ordered import OrderedRows, max_of, sum_of
from starloom.operators.ranking import with_quantile_scores
from tests.support import at, to_multiset, day, make_df

VERSION_SCHEMA = "id long, colour string, insert_date date"


def date_at_offset(offset: int):
    return day("2007-01-01") + timedelta(days=offset)


def test_max_row_per_key_does_not_mix_values_across_rows(spark):
    df = make_df(
        spark,
        "id long, rank int, note string",
        [(1, None, "z"), (1, 2, None), (1, 1, "y"), (None, 0, "x")],
    )
    assert to_multiset(max_row_per_key(df, ["id"], ["rank"])) == to_multiset(
        [(1, 2, None), (None, 0, "x")]
    )


def test_deduplication_conflict_detection_is_null_safe(spark):
    df = make_df(
        spark,
        "id long, value int",
        [(1, None), (1, None), (2, None), (2, 5), (3, 5), (3, 6), (4, 5)],
    )
    deduplicated_df = deduplicate_by_key(df, ["id"]).select("id", "copies", "conflict")
    assert to_multiset(deduplicated_df) == to_multiset(
        [(1, 2, False), (2, 2, True), (3, 2, True), (4, 1, False)]
    )


def test_change_detection_is_null_safe(spark):
    stored_df = make_df(
        spark,
        VERSION_SCHEMA,
        [(1, None, date_at_offset(0)), (2, None, date_at_offset(0))],
    )
    incoming_df = make_df(
        spark, "id long, colour string", [(1, None), (2, "red"), (3, None)]
    )
    assert to_multiset(
        changes.changed_rows(incoming_df, stored_df, "id")
    ) == to_multiset([(2, "red", "updated"), (3, None, "new")])


def test_single_pass_backfill_matches_daily_incremental_loads(spark):
    rng = random.Random(0)
    key_dates = [
        (key, date_at_offset(offset)) for key in range(40) for offset in range(8)
    ]
    stored, incoming = (
        [
            (key, rng.choice(["red", "blue", None]), insert_date)
            for key, insert_date in key_dates
            if rng.random() < fraction
        ]
        for fraction in (0.2, 0.7)
    )
    versions, expected = list(stored), []
    for key, colour, insert_date in sorted(incoming, key=lambda row: row[2]):
        colour_by_date = {
            date: value
            for version_key, value, date in versions
            if version_key == key and date <= insert_date
        }
        if insert_date not in colour_by_date and (
            not colour_by_date or colour_by_date[max(colour_by_date)] != colour
        ):
            versions.append((key, colour, insert_date))
            expected.append((key, colour, insert_date))

    marked_df = history.mark_new_versions(
        make_df(spark, VERSION_SCHEMA, incoming),
        make_df(spark, VERSION_SCHEMA, stored),
        "id",
    )
    assert to_multiset(marked_df.where("is_new").drop("is_new")) == to_multiset(
        expected
    )


def test_as_of_join_handles_long_history_and_downstream_filter(spark):
    versions = make_df(
        spark,
        VERSION_SCHEMA,
        [(1, str(index), date_at_offset(2 * index)) for index in range(3000)],
    )
    offsets = [-5, 0, 1, 2, 4095, 4096, 5998, 9000]
    df = make_df(
        spark,
        "id long, day date",
        [
            *((1, date_at_offset(offset)) for offset in offsets),
            (2, date_at_offset(0)),
            (None, date_at_offset(0)),
        ],
    )
    joined_df = history.as_of_join(df, versions, "id", "day")
    expected = [
        (date_at_offset(offset), str(min(max(offset, 0) // 2, 2999)))
        for offset in offsets
    ]
    assert to_multiset(
        joined_df.where("colour IS NOT NULL").select("day", "colour")
    ) == to_multiset(expected)
    assert joined_df.count() == df.count()


def test_foreign_key_check_compares_timestamps_by_date_and_ignores_nulls(spark):
    df = make_df(
        spark,
        "id long, paid timestamp_ntz",
        [(1, at("2007-01-01 23:59")), (2, at("2007-01-02")), (3, None)],
    )
    dates_df = make_df(spark, "date date", [(date_at_offset(0),), (date_at_offset(0),)])
    assert to_multiset(
        constraints.foreign_key_violations(df, ["id"], {"paid": dates_df})
    ) == to_multiset([(2, "paid", date_at_offset(1))])


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_across_slices_match_sequential_scan(spark, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, 1, rng.randrange(200)]), step, rng.choice([None, -3, step]))
        for step in range(2000)
    ]
    expected, values_by_key = [], {}
    for key, step, value in rows:
        preceding = values_by_key.setdefault(key if keys else None, [])
        expected.append(
            (step, sum(preceding) if preceding else None, max(preceding, default=None))
        )
        preceding += [] if value is None else [value]

    ordered = OrderedRows.of(
        make_df(spark, "key long, step long, value long", rows), keys, ["step"]
    )
    running_df = ordered.with_preceding(
        total=sum_of("value"), peak=max_of("value")
    ).rows
    assert ordered.is_sliced is not None
    assert to_multiset(running_df.select("step", "total", "peak")) == to_multiset(
        expected
    )


def test_session_gap_threshold_is_inclusive(spark):
    start = at("2007-03-10 12:00")
    gap = timedelta(minutes=30)
    long_session = [start + index * gap for index in range(500)]
    next_session_start = long_session[-1] + gap + timedelta(microseconds=1)
    events = [
        (1, event_id, ts)
        for event_id, ts in enumerate(
            [*long_session, next_session_start, next_session_start]
        )
    ]
    df = make_df(spark, "key long, id long, moment timestamp_ntz", events)
    sessions = with_sessions(
        df, ["key"], "moment", "id", gap // timedelta(microseconds=1)
    )
    assert to_multiset(sessions.groupBy("session_start").count()) == to_multiset(
        [(start, 500), (next_session_start, 2)]
    )


def test_covered_length_does_not_double_count_overlaps(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(3), start := rng.randrange(3000), start + rng.randrange(-5, 30))
        for _ in range(600)
    ]
    points = {(key, point) for key, start, end in rows for point in range(start, end)}
    coverage_df = covered_length(
        make_df(spark, "key long, start long, end long", rows), "key", "start", "end"
    )
    assert dict(coverage_df.collect()) == Counter(key for key, _ in points)


def test_blocked_intervals_match_pairwise_comparison(spark):
    rng, origin = random.Random(3), at("2007-03-10")
    rows = []
    for interval_id in rng.sample(range(-500, 500), 400):
        start = origin + timedelta(hours=rng.randrange(120))
        end = (
            None
            if rng.random() < 0.01
            else start + timedelta(hours=rng.randrange(-2, 6))
        )
        rows.append((rng.choice([1, 1, 2]), start, interval_id, end))
    expected = []
    for key, start, interval_id, _ in rows:
        preceding = [
            row for row in rows if row[0] == key and row[1:3] < (start, interval_id)
        ]
        blockers = sorted(
            row[1:3] for row in preceding if row[3] is None or row[3] > start
        )
        expected += (
            [(interval_id, key, start, len(blockers), blockers[0][1])]
            if blockers
            else []
        )

    intervals = make_df(
        spark, "key long, start timestamp_ntz, id long, end timestamp_ntz", rows
    )
    assert to_multiset(
        blocked_intervals(intervals, "key", "id", "start", "end")
    ) == to_multiset(expected)


def test_tied_values_get_equal_quantile_scores(spark):
    rng = random.Random(4)
    values = [rng.choice([7, rng.randrange(300)]) for _ in range(500)]
    scored_df = with_quantile_scores(
        make_df(spark, "merit long", zip(values)), {"grade": F.col("merit")}, grades=5
    )
    assert to_multiset(scored_df) == to_multiset(
        (value, 1 + 5 * sum(other < value for other in values) // 500)
        for value in values
    )


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(5).sample(range(10_000), 700)
    chains = [nodes[:400], sorted(nodes[400:698]), nodes[698:]]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert to_multiset(
        connected_components(make_df(spark, "high long, low long", edges))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "giants",
    [
        [range(5, 5000), range(0, 9000, 2)],
        [
            range(5, 20_000),
            range(0, 20_000, 2),
            [1, 2, *range(20_000, 40_000)],
            [2, 3, *range(20_000, 40_000)],
        ],
    ],
)
def test_oversized_baskets_count_towards_itemset_support(spark, giants):
    rng = random.Random(6)
    small_baskets = [set(rng.sample(range(25), rng.randint(1, 5))) for _ in range(80)]
    baskets = [*small_baskets, *map(set, giants)]
    candidates = {
        itemset
        for basket in small_baskets
        for size in range(2, 6)
        for itemset in combinations(sorted(basket), size)
    }
    support_counts = {
        itemset: sum(basket.issuperset(itemset) for basket in baskets)
        for itemset in candidates
    }

    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = make_df(spark, "basket long, item long", basket_items)
    expected = [
        (itemset, count, count / len(baskets))
        for itemset, count in support_counts.items()
        if count >= 3
    ]
    assert to_multiset(frequent_sets(df, ["basket"], "item", 3)) == to_multiset(
        expected
    )
