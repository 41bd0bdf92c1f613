import math
import random
from collections import Counter
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc, lag, lead, lit, repeat, spark_partition_id

from tests.helpers import april, assert_rows_equal, make_df, get_query_plan
from viewmart.functions.dates import DateWindow
from viewmart.operators.history import with_effective_days
from viewmart.operators.key_filter import KeyBloomFilter
from viewmart.operators.ordering import KeyedWindow, with_row_index
from viewmart.operators.quantiles import exact_quantiles
from viewmart.operators.sampling import stratified_sample
from viewmart.operators.sets import join_on_shared_columns, union_strict
from viewmart.operators.skew import fits_broadcast, lookup_join
from viewmart.operators.validation import (
    Field,
    ValidationError,
    build_rule_report,
    validate,
)
from viewmart.plans.subscribers import CONTRACT_DIMENSION
from viewmart.sources.extracts import SCHEMAS


@pytest.fixture
def no_coalescing(spark):
    """Disable AQE partition coalescing so small shuffles keep all their partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(0, 90, 1, 6).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = make_df(
        spark,
        "key int, label string",
        [(0, "hot"), (0, "too"), (4, "cold"), (5, "unused"), (None, "-")],
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("at_scale", "no_coalescing")
def test_salted_join_spreads_hot_key_across_tasks(spark):
    df = spark.range(0, 800, 1, 8).selectExpr("greatest(id, 700) AS key")
    joined_df = lookup_join(df, spark.range(800).toDF("key"), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.key == 700}) > 1


def test_broadcasts_only_when_measured_size_is_small(spark):
    narrow_df = spark.range(200)
    wide_df = spark.range(200).withColumn("text", repeat(lit("x"), 100_000))
    assert fits_broadcast(narrow_df) and not fits_broadcast(wide_df)
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(spark.range(10**12), narrow_df, ["id"])
    )


@pytest.mark.usefixtures("no_coalescing")
def test_bloom_filter_matches_null_keys_and_different_integer_widths(spark):
    bloom_filter = KeyBloomFilter(
        make_df(spark, "id int", [(7,), (None,), (-1,)]), ["id"]
    )
    df = spark.range(5000).union(make_df(spark, "id long", [(7,), (None,), (2**40,)]))
    assert_rows_equal(bloom_filter.matching(df), [(7,), (7,), (None,)])
    assert (
        bloom_filter.candidates(df).count()
        == df.count() - bloom_filter.others(df).count()
        < 10
    )


def test_row_index_is_contiguous_across_range_partitions(spark):
    indexed_df = with_row_index(spark.range(1000).repartition(5), [desc("id")])
    assert_rows_equal(indexed_df, [(value, 999 - value) for value in range(1000)])


@pytest.mark.usefixtures("at_scale", "no_coalescing")
def test_lag_and_lead_cross_block_boundaries_for_hot_keys(spark):
    key_counts = {"hot": 31, None: 9, "warm": 6, "cold": 2, "single": 1}
    df = make_df(
        spark,
        "key string, step int",
        [(key, step) for key, count in key_counts.items() for step in range(count)],
    )
    result_df = KeyedWindow(df, ["key"], ["step"]).with_adjacent(
        df, {"lag": lag("step"), "lead": lead("step")}
    )
    expected = [
        (key, step, step - 1 if step else None, step + 1 if step + 1 < count else None)
        for key, count in key_counts.items()
        for step in range(count)
    ]
    assert_rows_equal(result_df, expected)


def test_exact_quantiles_match_sort_based_reference(spark):
    rng = random.Random(2)
    groups = {
        f"ties {size}": [rng.randint(-3, 3) for _ in range(size)]
        for size in range(1, 14)
    }
    groups["wide"] = [
        rng.randint(-(2**63), 2**63 - 1) >> rng.randrange(64) for _ in range(500)
    ]
    groups[None] = [2**62 + offset for offset in range(101)]
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    fractions = {
        "least": Fraction(0),
        "third": Fraction(1, 3),
        "half": Fraction(1, 2),
        "greatest": Fraction(1),
    }

    def compute_quantile(values, fraction):
        position = fraction * (len(values) - 1)
        sorted_values = sorted(values)
        return (
            sorted_values[math.floor(position)],
            sorted_values[math.ceil(position)],
            float(position % 1),
        )

    expected = [
        (
            name,
            len(values),
            *[compute_quantile(values, fraction) for fraction in fractions.values()],
        )
        for name, values in groups.items()
    ]
    quantiles_df = exact_quantiles(
        make_df(spark, "name string, value bigint", rows), "value", fractions, ["name"]
    )
    assert_rows_equal(quantiles_df, expected)


@pytest.mark.usefixtures("no_coalescing")
def test_stratified_sample_is_exact_deterministic_and_uniform(spark):
    stratum_sizes = {"huge": 3000, "ten": 10, "eleven": 11, None: 1}
    population = [
        (f"{stratum}{n}", stratum, n)
        for stratum, size in stratum_sizes.items()
        for n in range(size)
    ]
    df = make_df(spark, "key string, stratum string, n int", population)
    sample = stratified_sample(df, "key", "stratum", 10).collect()
    assert Counter(row.stratum for row in sample) == {
        "huge": 300,
        "ten": 1,
        "eleven": 2,
        None: 1,
    }
    assert all(row.stratum_size == stratum_sizes[row.stratum] for row in sample)
    assert 120 < sum(row.n >= 1500 for row in sample) < 180
    assert_rows_equal(
        stratified_sample(df.orderBy(desc("key")), "key", "stratum", 10), sample
    )
    assert set(stratified_sample(df, "key", "stratum", 10, seed=1).collect()) != set(
        sample
    )


def test_join_on_shared_columns_keeps_unmatched_rows_in_key_order(spark):
    left_df = make_df(spark, "k int, x string", [(2, "x2"), (None, "x0"), (1, "x1")])
    right_df = make_df(spark, "y string, k int", [("y3", 3), ("y2", 2), ("y0", None)])
    assert join_on_shared_columns(left_df, right_df).collect() == [
        (None, "x0", "y0"),
        (1, "x1", None),
        (2, "x2", "y2"),
        (3, None, "y3"),
    ]
    with pytest.raises(ValueError):
        join_on_shared_columns(left_df.drop("k"), right_df)


def test_union_strict_keeps_duplicates_and_rejects_type_mismatch(spark):
    df = make_df(spark, "k int, x string", [(1, "a")])
    assert_rows_equal(union_strict(df, df.select("x", "k")), [(1, "a"), (1, "a")])
    with pytest.raises(ValueError):
        union_strict(df, df.withColumn("k", col("k").cast("bigint")))


MODEL = (
    Field("key", "string", unique=True),
    Field("code", "bigint"),
    Field("note", "string", optional=True),
)


def test_strict_validation_reports_all_violations(spark):
    df = make_df(
        spark,
        "key string, code int, more int",
        [("a", 1, 0), ("a", None, 0), (None, 2, 0), (None, 2, 0)],
    )
    with pytest.raises(ValidationError) as exc_info:
        validate(df, MODEL)
    assert sorted(exc_info.value.findings) == [
        "code breaks not_null in 1 rows",
        "code is int, not bigint",
        "extra column more",
        "key breaks not_null in 2 rows",
        "key breaks unique in 2 rows",
        "missing column note",
    ]
    with pytest.raises(ValidationError):
        build_rule_report(df, MODEL)


def test_validation_accepts_optional_nulls_and_allowed_extra_columns(spark):
    df = make_df(
        spark,
        "key string, code bigint, note string, more int",
        [("a", 1, None, 0), ("A", 1, None, 0)],
    )
    assert validate(df, MODEL, allow_extra=True) is df


def test_effective_days_handle_min_and_max_date_bounds(spark):
    versions = [
        (
            "C01",
            None,
            None,
            None,
            False,
            datetime(2022, 4, 1),
            datetime(2022, 4, 9, 12),
        ),
        (
            "C01",
            None,
            None,
            None,
            False,
            datetime(2022, 4, 9, 12),
            datetime(2022, 4, 10),
        ),
        ("C01", None, None, None, True, datetime(2022, 4, 10), None),
    ]
    history_df = make_df(spark, SCHEMAS["contract_dim"], versions)
    effective_days_df = with_effective_days(
        history_df, CONTRACT_DIMENSION, DateWindow(date.min, date.max)
    )
    assert_rows_equal(
        effective_days_df.select("first_day", "last_day"),
        [(april(1), april(9)), (april(10), date.max)],
    )


@pytest.mark.usefixtures("at_scale")
def test_salted_join_handles_struct_keys_with_different_nullability(spark):
    df = spark.range(20).selectExpr("named_struct('shelf', id div 19) AS key")
    lookup_df = make_df(
        spark,
        "key struct<shelf: long>, name string",
        [({"shelf": 0}, "hot"), ({"shelf": None}, "none")],
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], "left").select("name"),
        [("hot",)] * 19 + [(None,)],
    )
