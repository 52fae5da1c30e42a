"""Tests that join, rank, timeline and connected-component operators are exact and handle skew."""

import random
from bisect import bisect_right
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import sort_records, get_physical_plan, rows, table
from tillwise.operators.components import find_component_roots
from tillwise.operators.joins import join_lookup
from tillwise.operators.timeline import as_of_join, build_change_history
from tillwise.session import session_settings

START = datetime(2024, 1, 1)
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}

_rng = random.Random(1)
REVENUE_CASES = {
    "ties at the cut": [100, 90, 90, 80, 70, 60, 50, 40, 30, 20, None],
    "one customer": [5],
    "all equal": [7] * 30,
    "mostly null": [None] * 40 + [1, 2],
    "one hot value": [
        _rng.choice([0, None, _rng.randrange(-500, 500)]) for _ in range(900)
    ],
    "beyond doubles": [10**30 + _rng.randrange(40) for _ in range(200)],
}


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_revenue_df(spark, values):
    records = [
        (n, None if value is None else Decimal(value)) for n, value in enumerate(values)
    ]
    return table(spark, "id long, value decimal(38,2)", records)


def count_greater_values(values):
    sorted_values = sorted(value for value in values if value is not None)
    return [
        len(sorted_values)
        - (0 if value is None else bisect_right(sorted_values, value))
        for value in values
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_lookup_join_matches_regular_join(spark, without_broadcasts, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 4 WHEN id % 7 = 0 THEN NULL WHEN id % 5 = 0 THEN 9 ELSE id END"
    sales_df = spark.range(9000).selectExpr(f"{key_expr} AS key", "id % 2 AS detail")
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "string(id) AS label")
    assert rows(join_lookup(sales_df, lookup_df, "key", how)) == rows(
        sales_df.join(lookup_df, "key", how)
    )


def test_skew_safe_lookup_join_handles_empty_inputs(spark, without_broadcasts):
    keys_df = spark.range(3)
    assert rows(join_lookup(keys_df.filter("id < 0"), keys_df, "id")) == []
    assert rows(
        join_lookup(keys_df, keys_df.filter("id < 0"), "id", "left_anti")
    ) == rows(keys_df)


def test_lookup_join_spreads_hot_key_across_partitions(spark, without_broadcasts):
    sales_df = spark.range(30_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 1, id) AS key"
    )
    lookup_df = spark.range(30_000).toDF("key")
    with session_settings(
        spark, AQE_DISABLED_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        assert max_partition_fraction(sales_df.join(lookup_df, "key")) > 0.5
        assert max_partition_fraction(join_lookup(sales_df, lookup_df, "key")) < 0.1


def test_small_lookup_is_broadcast_despite_overestimated_size(spark):
    sales_df = spark.range(10_000).selectExpr("id % 3 AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan = get_physical_plan(
            join_lookup(sales_df, sales_df.groupBy("key").count(), "key")
        )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_change_history_is_exact_and_spreads_hot_key_across_partitions(spark):
    rng = random.Random(2)
    names = [
        name
        for _ in range(300)
        for name in [rng.choice(["a", None])] * rng.choice([1, 40])
    ]
    names[2000:3000] = ["steady"] * 1000
    records = [
        (1, name, n, START + timedelta(microseconds=n)) for n, name in enumerate(names)
    ]
    changes = [next(run) for _, run in groupby(records, key=lambda record: record[1])]
    end_times = [record[3] for record in changes[1:]] + [None]
    updates_df = table(
        spark, "id long, name string, file_id long, arrived_at timestamp_ntz", records
    )
    with session_settings(spark, AQE_DISABLED_CONF):
        history_df = build_change_history(updates_df, "id", ["name"])
        assert rows(history_df) == [
            (1, version, change[1], change[3], end_time)
            for version, (change, end_time) in enumerate(zip(changes, end_times), 1)
        ]
        assert max_partition_fraction(history_df) < 0.4


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(3)
    events = [(rng.choice([1, 1, 2, 3, 4]), rng.randrange(400), n) for n in range(1500)]
    states = {
        (1, rng.randrange(50, 400)): rng.choice(["x", "y", None]) for _ in range(150)
    }
    states |= {(2, 7): "rare", (3, None): "always", (3, 399): "last"}

    def get_state_as_of(key, time):
        candidates = [
            (t is not None, t)
            for k, t in states
            if k == key and (t is None or t <= time)
        ]
        return states[key, max(candidates)[1]] if candidates else None

    joined_df = as_of_join(
        table(spark, "key long, time long, event long", events),
        table(
            spark,
            "key long, time long, label string",
            [(*k, v) for k, v in states.items()],
        ),
        "key",
        "time",
    )
    assert rows(joined_df) == sort_records(
        (*event, get_state_as_of(*event[:2])) for event in events
    )


@pytest.mark.parametrize(
    "sampled", ["false", "key = 1", "key IS NULL", "time < 9", "true"]
)
def test_as_of_join_with_nulls_and_duplicates_is_independent_of_sample(spark, sampled):
    events = [(key, time) for key in (None, 1, 2, 3) for time in (None, *range(60))] * 2
    states = [
        (None, 30, "no key"),
        (1, None, "always"),
        (1, 5, "a"),
        (1, 6, None),
        (1, 50, "b"),
    ]
    states += [(2, 59, "late"), (4, 0, "unused")]

    def get_state_as_of(key, time):
        as_of = -1 if time is None else time
        return [
            None,
            *(
                label
                for k, t, label in states
                if k == key and (t is None or t <= as_of)
            ),
        ][-1]

    events_df = table(spark, "key int, time int", events)
    states_df = table(spark, "key long, time long, label string", states)
    joined_df = as_of_join(
        events_df, states_df, "key", "time", events_df.filter(sampled)
    )
    assert rows(joined_df) == sort_records(
        (*event, get_state_as_of(*event)) for event in events
    )


def test_as_of_join_handles_empty_inputs(spark):
    events_df = table(spark, "key long, time long", [(1, 2)])
    states_df = table(spark, "key long, time long, label string", [(1, 1, "a")])
    assert rows(as_of_join(events_df.filter("false"), states_df, "key", "time")) == []
    assert rows(as_of_join(events_df, states_df.filter("false"), "key", "time")) == [
        (1, 2, None)
    ]


@pytest.mark.parametrize("hot", ["1", "NULL"])
def test_as_of_join_spreads_hot_key_across_partitions(spark, hot):
    events_df = spark.range(40_000).selectExpr(
        f"if(id % 2 = 0, {hot}, id + 1) AS key", "id AS time"
    )
    states_df = spark.range(0, 40_000, 100).selectExpr(
        f"bigint({hot}) key", "id time", "id since"
    )
    with session_settings(spark, AQE_DISABLED_CONF):
        joined_df = as_of_join(events_df, states_df, "key", "time").filter(
            "since = time - time % 100"
        )
        assert joined_df.count() == 20_000
        assert max_partition_fraction(joined_df) < 0.4


def test_connected_components_match_brute_force_on_chains_hubs_and_cycles(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 2000), 200)
    edges = [*zip(chain, chain[1:]), *((n, n + 1) for n in range(100)), (500, 500)]
    edges += [(900, n) for n in range(700, 800)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    expected_roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if expected_roots[a] != expected_roots[b]
    ]:
        for a, b in unmerged_edges:
            expected_roots[a] = expected_roots[b] = min(
                expected_roots[a], expected_roots[b]
            )
    assert max(Counter(expected_roots.values()).values()) == 200

    roots_df = find_component_roots(table(spark, "a long, b long", edges), "a", "b")
    assert rows(roots_df) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )
