"""Skew-resistant joins and windows must match their built-in equivalents and split hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, row_number, struct

from caseledger.operators import skew
from tests.support import assert_same_rows, get_physical_plan, collect_rows

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events with half of the rows on key 0 and very unevenly spaced positions."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, 0, id % 101) AS key",
        "IF(id < 2900, id - 7, id * 1000000000000000) AS position",
        "NULLIF(pmod(hash(id), 50), 7) AS amount",
    )


@pytest.mark.parametrize("condition", ["true", "key <> 0", "false"])
def test_window_scans_match_builtin_window_functions(events, condition):
    df = events.filter(condition)
    amount = col("amount")
    actual = skew.with_window_scans(
        df,
        ["key"],
        "position",
        before=skew.lag_scan(struct(amount)),
        after=skew.lead_scan(struct(amount)),
        peak=skew.preceding_max_scan(amount),
        so_far=skew.preceding_sum_scan(amount),
        total=skew.total_sum_scan(amount),
    )
    ordered_window = Window.partitionBy("key").orderBy("position")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumns(
        {
            "before": lag(struct(amount)).over(ordered_window),
            "after": lead(struct(amount)).over(ordered_window),
            "peak": F.max(amount).over(preceding_window),
            "so_far": coalesce(F.sum(amount).over(preceding_window), lit(0)),
            "total": F.sum(amount).over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(actual, expected)


def test_hot_key_is_split_across_window_partitions(events):
    count_scan = skew.total_sum_scan(lit(1))
    bucket_count_scan = skew.WindowScan(
        count_scan.value, count_scan.over, count_scan.summarise, lambda local, _: local
    )
    sizes = skew.with_window_scans(events, ["key"], "position", size=bucket_count_scan)
    assert sizes.agg(F.max("size")).first()[0] <= 2 * NUM_ROWS / skew.num_salt_buckets(
        events
    )


def test_global_rank_matches_row_number(events):
    expected = events.withColumn("rank", row_number().over(Window.orderBy("position")))
    assert_same_rows(skew.with_global_rank(events, "position", "rank"), expected)


@pytest.mark.parametrize("cuts", [[], [3], [-1, 2, 2, 5], list(range(0, 14, 2))])
def test_bucket_index_counts_boundaries_below_value(spark, cuts):
    bucketed_df = spark.range(-3, 16).withColumn(
        "slice", skew.bucket_index(col("id"), cuts)
    )
    assert all(
        row["slice"] == sum(boundary < row["id"] for boundary in cuts)
        for row in collect_rows(bucketed_df)
    )


@pytest.fixture(scope="module")
def facts(spark):
    return spark.range(0, 200, 3).selectExpr("id AS key", "repeat('x', 100) AS fact")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(events, facts, how):
    joined_df = skew.salted_lookup(events, facts, ["key"], "position", how)
    assert_same_rows(joined_df, events.join(facts, "key", how))


def test_salted_join_matches_unsalted_join(spark, events):
    right_df = spark.range(30).selectExpr("IF(id < 10, 0, id) AS key", "id")
    joined_df = skew.salted_join(events, right_df, ["key"], ("position", "id"))
    assert_same_rows(joined_df, events.join(right_df, "key"))


@pytest.mark.parametrize(("limit", "salted"), [(1_000_000, False), (1_000, True)])
def test_adaptive_lookup_broadcasts_only_below_size_threshold(
    events, facts, limit, salted
):
    joined_df = skew.adaptive_lookup(events, facts, ["key"], "position", limit=limit)
    assert ("_salt" in get_physical_plan(joined_df)) == salted
    assert_same_rows(joined_df, events.join(facts, "key"))


@pytest.mark.parametrize("limit", [1_000_000, 0])
@pytest.mark.parametrize("condition", ["id BETWEEN 5 AND 9", "id = 7", "false"])
def test_semi_join_matches_null_safe_left_semi_join(spark, events, limit, condition):
    keys_df = (
        spark.range(20).filter(condition).selectExpr("int(NULLIF(id, 7)) AS amount")
    )
    expected = events.join(
        keys_df, events["amount"].eqNullSafe(keys_df["amount"]), "left_semi"
    )
    assert_same_rows(
        skew.semi_join(events, keys_df.union(keys_df), limit, ["amount"]), expected
    )


def test_semi_join_with_few_keys_pushes_down_range_filters_without_shuffle(
    spark, facts, tmp_path
):
    facts.write.parquet(f"{tmp_path}/facts")
    stored_df = spark.read.parquet(f"{tmp_path}/facts")
    keys_df = spark.range(2, 40, 37).toDF("key")
    plan = get_physical_plan(skew.semi_join(stored_df, keys_df, sorted_by=["key"]))
    for key in (2, 39):
        assert f"GreaterThanOrEqual(key,{key}),LessThanOrEqual(key,{key})" in plan
    assert "hashpartitioning" not in plan
