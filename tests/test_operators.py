"""Test the generic operators against naive implementations on skewed data."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import ordered, patterns, recurrence
from fleetspark.operators.components import connected_components
from fleetspark.operators.keyed import (
    first_per_key,
    lookup,
    upsert,
    most_frequent,
    prefilter_by_keys,
    anti_join_stored,
)
from fleetspark.operators.ordered import (
    MAX_SLICES_CONF,
    SLICE_COLUMN,
    SLICE_ROWS_CONF,
    KeyedOrder,
)
from fleetspark.operators.parallel import SMALL_TABLE_BYTES_CONF
from fleetspark.operators.quantiles import exact_quantiles
from fleetspark.operators.recurrence import RecurrenceStep, compute_recurrence
from fleetspark.operators.similarity import similar_parts, similar_texts
from tests.bruteforce import cells
from tests.support import assert_same_rows, collect_as_dicts

SCHEMA = "id long, key string, part string, time int, value long"


def generate_skewed_rows(num_rows=600):
    choice = random.Random(3).choice
    return [
        {
            "id": row_id,
            "key": choice(["hot", "hot", "hot", None, f"cold{row_id // 9}"]),
            "part": choice(["a", "b", None]),
            "time": choice([None, 5, 5, 5, *range(6)]),
            "value": choice([None] * 30 + [row_id]),
        }
        for row_id in range(num_rows)
    ]


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("keys", "within"), [(["key"], []), (["key"], ["part"]), ([], [])]
)
def test_window_measures_match_sequential_reference(session, keys, within):
    rows = generate_skewed_rows()
    df = session.createDataFrame(rows, SCHEMA)
    result_df = KeyedOrder(df, keys, ["time"], ["id"]).scan(
        df,
        within,
        number=ordered.row_number(),
        so_far=ordered.running_sum("id"),
        before=ordered.previous_row("value"),
        last=ordered.last_known("value"),
        next=ordered.next_known("value"),
        record=ordered.max_before("value"),
        opening=ordered.group_first("value"),
        closing=ordered.group_last("value"),
        lowest=ordered.group_min("value"),
        whole=ordered.group_sum("id"),
    )
    for group in cells.groups(
        cells.sort_rows(rows, "time", "id"), (*keys, *within)
    ).values():
        values = [row["value"] for row in group]
        running_sums = list(accumulate(row["id"] for row in group))
        for i, row in enumerate(group):
            row |= {
                "number": i + 1,
                "so_far": running_sums[i],
                "before": {"value": values[i - 1]} if i else None,
                "last": cells.first(*values[i::-1]),
                "next": cells.first(*values[i:]),
                "record": max(set(values[:i]) - {None}, default=None),
                "opening": cells.first(*values),
                "closing": cells.first(*values[::-1]),
                "lowest": min(set(values) - {None}, default=None),
                "whole": running_sums[-1],
            }
    assert_same_rows(collect_as_dicts(result_df), rows)


def test_hot_key_is_sliced_when_all_timestamps_tie(strained):
    df = strained.range(3000).select(
        "id", F.least("id", F.lit(2000)).alias("key"), F.lit(7).alias("time")
    )
    slices = (
        KeyedOrder(df, ["key"], ["time"], ["id"])
        .partition(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(row["count"] for row in slices) < 100
    assert {row.key for row in slices if row[SLICE_COLUMN]} == {2000}


def test_slice_count_is_bounded(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, "10")
    session.conf.set(MAX_SLICES_CONF, "6")
    df = session.range(5000).withColumn("key", F.lit("hot"))
    assert (
        KeyedOrder(df, ["key"], [], ["id"])
        .partition(df)
        .select(SLICE_COLUMN)
        .distinct()
        .count()
        == 6
    )


@pytest.mark.parametrize("hot_share", [0, 0.2])
@pytest.mark.parametrize("count", [10_000, 40_000])
def test_chained_window_task_size_does_not_grow_with_table_size(
    spark, capsys, count, hot_share
):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, "1000")
    session.conf.set("spark.fleetspark.taskRows", "1000")
    hot_count = int(count * hot_share)
    df = session.range(count).selectExpr(
        "id", f"if(id < {hot_count}, -1, id div 10) AS key", "id % 2 AS part"
    )
    order = KeyedOrder(df, ["key"], [], ["id"])
    numbered_df = order.scan(order.partition(df), number=ordered.row_number())
    numbered_df = order.scan(numbered_df, ["part"], in_part=ordered.row_number())
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == count and max(Counter(row.task for row in rows).values()) < 2500
    offsets = [row.id if row.id < hot_count else row.id % 10 for row in rows]
    assert [(row.number, row.in_part) for row in rows] == [
        (offset + 1, offset // 2 + 1) for offset in offsets
    ]
    numbered_df.explain()
    assert capsys.readouterr().out.count("- Exchange ") == 1


def test_many_small_groups_in_hot_key_add_no_shuffle(spark, capsys):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, "5000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    df = session.range(40_000).selectExpr(
        "id", "id div 40000 AS key", "md5(string(id div 2)) AS pair"
    )
    order = KeyedOrder(df, ["key"], [], ["id"])
    result_df = order.scan(
        order.partition(df), ["pair"], lowest=ordered.group_min("id")
    )
    result_df.explain()
    assert order.has_hot_keys and capsys.readouterr().out.count("- Exchange ") == 1
    assert result_df.filter("lowest = id - id % 2").count() == 40_000


def test_global_row_number_returns_sorted_rows(strained):
    df = strained.range(400).select((F.col("id") * 37 % 401).alias("id"))
    rows = (
        KeyedOrder(df, [], [], ["id"]).scan(df, number=ordered.row_number()).collect()
    )
    assert [row.number for row in rows] == list(range(1, 401))


def test_non_broadcast_lookup_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    fact_df = session.range(0, 30_000, numPartitions=8).select(
        "id", F.least("id", F.lit(1000)).alias("key")
    )
    dim_df = first_per_key(
        session.range(4000).select(F.floor(F.col("id") / 2).alias("key"), "id"),
        ["key"],
        ["id"],
    )
    totals_df = (
        lookup(fact_df, dim_df.withColumnRenamed("id", "first"), ["key"])
        .groupBy("key", "first")
        .sum("id")
    )
    assert len(totals_df.collect()) == 1001
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_small_batch_prefilters_stored_table_without_shuffle(spark, capsys):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES_CONF, "0")
    stored_df = session.range(2_000_000)
    batch_df = session.range(1_999_998, 2_000_002)
    prefilter_by_keys(stored_df, batch_df, ["id"]).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(
        row.id for row in anti_join_stored(batch_df, stored_df, ["id"]).collect()
    ) == [2_000_000, 2_000_001]


def test_null_safe_lookup_is_opt_in(spark):
    df = spark.createDataFrame([(None,), ("a",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, value int")
    assert dict(lookup(df, lookup_df, ["key"]).collect()) == {None: None, "a": 2}
    assert dict(lookup(df, lookup_df, ["key"], nulls_match=True).collect()) == {
        None: 1,
        "a": 2,
    }


def test_upsert_updates_only_selected_columns_and_overwrites_with_nulls(spark):
    stored_df = spark.createDataFrame(
        [(1, "x", "p"), (1, "y", "q"), (2, "z", "r")], "key int, a string, b string"
    )
    updates_df = spark.createDataFrame(
        [(1, None, "new"), (3, "w", "s")], stored_df.schema
    )
    assert set(map(tuple, upsert(stored_df, updates_df, ["key"], ["a"]).collect())) == {
        (1, None, "p", "updated"),
        (1, None, "q", "updated"),
        (2, "z", "r", "kept"),
        (3, "w", "s", "inserted"),
    }


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [(1, value) for value in ("b", "a", "b", "a", None, None, None)],
        "key int, v string",
    )
    assert collect_as_dicts(most_frequent(df, ["key"], usual="v")) == [
        {"key": 1, "count": 7, "usual": "a"}
    ]


@pytest.mark.parametrize("taking", [0.0, 0.03, 0.6], ids=["never", "rarely", "often"])
def test_sliced_recurrence_matches_sequential_reference(strained, taking):
    rng, rows, state = random.Random(5), [], {}
    for row_id in range(330):
        reading = rng.randrange(900)
        bounds = [reading - 20, reading - 10, reading + 20]
        below, lowest, above = (
            max(bound, 0) if rng.random() < taking else None for bound in bounds
        )
        row = dict(
            id=row_id,
            key=rng.choice(["hot", "hot", "warm", f"cold{row_id // 20}"]),
            reading=reading,
        )
        row |= dict(
            gain=rng.randrange(4),
            half=rng.random() < 0.3,
            below=below,
            lowest=lowest,
            above=above,
        )
        prev_value = state.get(row["key"])
        accept_reading = prev_value is None or (
            (below is not None and prev_value < below)
            or (above is not None and prev_value > above)
            or (lowest is not None and lowest <= prev_value <= reading)
        )
        state[row["key"]] = (
            reading
            if accept_reading
            else round(prev_value + row["gain"] + Fraction(row["half"], 2))
        )
        rows.append(row | {"result": state[row["key"]]})

    schema = "id long, key string, reading long, gain long, half boolean, below long, lowest long, above long"
    df = strained.createDataFrame(rows, schema)
    order = KeyedOrder(df, ["key"], [], ["id"])
    assert order.has_hot_keys
    assert_same_rows(
        collect_as_dicts(
            compute_recurrence(
                df, order, result=RecurrenceStep(*map(F.col, df.columns[2:]))
            )
        ),
        rows,
    )


def test_hot_key_recurrence_converges_quickly_when_most_readings_are_rejected(
    strained, monkeypatch
):
    calls, try_entries = [], recurrence._try_entries
    monkeypatch.setattr(
        recurrence, "_try_entries", lambda *args: calls.append(1) or try_entries(*args)
    )
    df = strained.range(3000).withColumn("key", F.lit("hot"))
    id_col = F.col("id")
    step = RecurrenceStep(
        reading=id_col * 10,
        gain=F.lit(3),
        half=id_col % 2 == 0,
        take_above=F.when(id_col % 1000 == 0, -1),
    )
    sliced = (
        compute_recurrence(df, KeyedOrder(df, ["key"], [], ["id"]), value=step)
        .orderBy("id")
        .collect()
    )
    unsliced = (
        compute_recurrence(df, KeyedOrder(df, ["key"], [], ["id"], count=0), value=step)
        .orderBy("id")
        .collect()
    )
    expected = accumulate(
        range(3000),
        lambda acc, n: round(acc + 3 + (n % 2 == 0) / 2) if n % 1000 else n * 10,
    )
    assert (
        [row.value for row in sliced]
        == [row.value for row in unsliced]
        == list(expected)
    )
    assert len(calls) <= 5


def test_exact_quantiles(session):
    rows = [
        row | {"value": None if row["time"] is None else row["id"] % 17 * 3}
        for row in generate_skewed_rows()
    ]
    quantiles = {"low": 0, "quarter": 0.25, "half": 0.5, "high": 1}
    result_df = exact_quantiles(
        session.createDataFrame(rows, SCHEMA), ["key"], "value", ["id"], **quantiles
    )
    expected = [
        {"key": key, "count": len(group)}
        | {
            name: float(cells.quantile([row["value"] for row in group], q))
            for name, q in quantiles.items()
        }
        for key, group in cells.groups(
            (row for row in rows if row["value"] is not None), "key"
        ).items()
    ]
    assert_same_rows(collect_as_dicts(result_df), expected)


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
        (801, 802),
        (802, 801),
    ]
    expected = (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys([*range(501, 700), 999], 500)
        | {802: 801}
    )
    actual = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())


@pytest.mark.parametrize("at_least", [Fraction(3, 4), Fraction(4, 5), Fraction(17, 19)])
def test_similarity_joins_return_all_pairs_meeting_threshold(spark, at_least):
    rng = random.Random(7)
    entries = {"".join(rng.choices("ab 🛵", k=rng.randint(1, 24))) for _ in range(40)}
    texts = set()
    for text in sorted(entries) * 4:
        for _ in range(rng.randrange(6)):
            edit_pos = rng.randrange(len(text) + 1)
            text = (
                text[:edit_pos]
                + rng.choice(["", "a", "b", "\n"])
                + text[edit_pos + rng.randrange(2) :]
            )
        texts.add(text + rng.choice(["", "", "bbbbbbbbb"]) or "a")
    input_dfs = [
        spark.createDataFrame([(value,) for value in values], f"{name} string")
        for name, values in (("text", texts), ("entry", entries))
    ]
    for join_fn, score_fn in (
        (similar_texts, cells.likeness),
        (similar_parts, cells.best_window),
    ):
        best_matches = (
            join_fn(*input_dfs, at_least)
            .groupBy("text", "entry", "length")
            .max("agreeing")
            .collect()
        )
        assert {
            (text, entry): Fraction(matched, length)
            for text, entry, length, matched in best_matches
        } == {
            pair: score
            for pair in product(texts, entries)
            if (score := score_fn(*pair)) >= at_least
        }


def test_fuzzy_substring_join_matches_at_any_offset_without_broadcasting_texts(
    spark, capsys
):
    texts_df = spark.createDataFrame(
        [("🛵" * offset + "abcdXfgh" + "z" * 40,) for offset in range(70)],
        "text string",
    )
    matches_df = similar_parts(
        texts_df, spark.createDataFrame([("abcdefgh",)], "entry string"), Fraction(7, 8)
    )
    matches_df.explain("formatted")
    broadcasts = re.findall(r"BroadcastExchange\nInput .*", capsys.readouterr().out)
    assert len(broadcasts) == 2 and all(
        "entry" in node and not re.search("text|window", node) for node in broadcasts
    )
    assert matches_df.select("text").distinct().count() == 70


def test_pattern_join_skips_invalid_patterns_and_batches_long_lists(spark, monkeypatch):
    monkeypatch.setattr(patterns, "PATTERNS_PER_PASS", 3)
    regexes = ["^a", "B$", "b$", "(", "c+", "c+", "[", None, "é", "x|y"]
    texts = ["ab", "ccÉ", "y", "(", None]
    rules_df = spark.createDataFrame(
        list(enumerate(regexes)), "rule int, pattern string"
    )
    rules_df = rules_df.select("rule", patterns.search_regex("pattern").alias("regex"))
    matches_df = patterns.pattern_join(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        rules_df,
    )
    expected = [
        (text, rule)
        for text in texts[:-1]
        for rule, regex in enumerate(regexes)
        if cells.matches_pattern(regex, text)
    ]
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)
