"""Test that query plans avoid superlinear work and distribute skewed keys across tasks."""

import inspect
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from lakeshape import storage
from lakeshape.jobs import JOBS
from lakeshape.operators.aggregates import collect_records, concat_values_per_key
from lakeshape.operators.intervals import lookup_valid_on
from lakeshape.operators.joins import lookup, pad_missing_details
from lakeshape.operators.ordering import compute_equi_depth_bounds, number_rows
from lakeshape.operators.ranking import top_per_key
from lakeshape.plans.ledger.reports import ledger_voucher_check
from lakeshape.plans.marts.export import CRM_MARTS, OA_MARTS
from lakeshape.plans.people.careers import covered_duration
from lakeshape.plans.programs.dimension import build_program_dimension
from lakeshape.plans.store.sales import build_track_buyers, build_track_sales
from lakeshape.sources import open_tables
from tests.support import executed_plan


@pytest.fixture
def like_a_cluster(configure):
    """Simulate cluster-scale data by disabling auto broadcast joins and lowering AQE skew thresholds to kilobytes."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "20k")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    ids = spark.range(90_000, numPartitions=8)
    return ids.selectExpr("id", "IF(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS text")


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    ).values()
    return max(sizes) / sum(sizes)


def test_chained_lookups_on_aggregates_use_skew_joins(skewed, like_a_cluster):
    with_counts = lookup(skewed, skewed.groupBy("k").count(), "k", hot=True)
    result = (
        lookup(
            with_counts,
            skewed.groupBy("k").agg(F.min("id").alias("first")),
            "k",
            hot=True,
        )
        .groupBy("k")
        .agg(F.max(F.struct("count", "first", "text")))
    )
    assert executed_plan(result).count("SortMergeJoin(skew=true)") == 2


def test_default_lookup_splits_skewed_partition(spark, skewed, like_a_cluster):
    assert (
        max_partition_share(lookup(skewed, spark.range(100_000).toDF("k"), "k")) < 0.1
    )


@pytest.mark.parametrize("hot", [False, True])
def test_join_key_filter_is_pushed_down_to_both_scans(spark, sample_source, hot):
    tables = open_tables(spark, sample_source)
    sides = (
        tables.entity(name).select("person_id") for name in ("opportunity", "contact")
    )
    assert (
        executed_plan(
            lookup(*sides, "person_id", hot=hot).filter("person_id = 5")
        ).count("EqualTo(person_id,5)")
        == 2
    )


@pytest.mark.parametrize(
    ("build", "most"), [(build_track_sales, 18), (build_program_dimension, 15)]
)
def test_wide_tables_have_bounded_shuffle_count(
    spark, sample_source, like_a_cluster, build, most
):
    plan = (
        build(open_tables(spark, sample_source))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") <= most


def test_vouchers_are_shuffled_once_after_partial_aggregation(spark, sample_source):
    plan = executed_plan(ledger_voucher_check(spark, sample_source))
    shuffles = [
        node for node in plan.splitlines() if "Exchange" in node and "voucher" in node
    ]
    assert len(shuffles) == 1
    assert "partial_sum" in plan.partition(shuffles[0])[2]


def test_voucher_check_uses_skew_join_when_accounts_cannot_be_broadcast(
    spark, skewed, tmp_path, like_a_cluster
):
    postings = skewed.selectExpr(
        "'a' AS dataareaid",
        "text AS voucher",
        "string(k) AS accountnum",
        "1 AS amountmst",
    )
    postings.write.parquet(f"{tmp_path}/erp_ledgertrans.parquet")
    postings.select("dataareaid", "accountnum").distinct().write.parquet(
        f"{tmp_path}/erp_ledgertable.parquet"
    )
    assert "SortMergeJoin(skew=true)" in executed_plan(
        ledger_voucher_check(spark, str(tmp_path))
    )


def test_skewed_key_values_are_collected_in_order_from_bounded_pages(
    skewed, monkeypatch
):
    monkeypatch.setattr("lakeshape.operators.ordering.ROWS_PER_RANGE", 5_000)
    records_by_key = collect_records(skewed, "k", ["id"], ["id"], "rows")
    assert "_page" in executed_plan(records_by_key.filter("k = 0"))
    assert records_by_key.filter("k = 0").select("rows.id").first()[0] == list(
        range(0, 90_000, 3)
    )
    names = skewed.selectExpr("k", "left(text, 3) AS name")
    expected = ", ".join(
        sorted(name for (name,) in names.filter("k = 0").select("name").collect())
    )
    assert (
        concat_values_per_key(names, "k", "name", "names")
        .filter("k = 0")
        .first()["names"]
        == expected
    )


def test_equi_depth_bounds_on_skewed_key_shuffle_only_partial_aggregates(spark):
    row_count = 1_000_000
    keys = spark.range(row_count).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS k", "id * id AS id"
    )
    bounds = compute_equi_depth_bounds(keys, ["k", "id"], 16)
    plan = executed_plan(bounds)
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan.partition("Exchange")[2]
    )
    assert [part["rows"] for part in bounds.collect()] == pytest.approx(
        [row_count / 16] * 16, abs=0.005 * row_count
    )


def test_master_detail_join_splits_skewed_partition(spark, skewed, like_a_cluster):
    masters = spark.range(100_000).toDF("k")
    assert (
        max_partition_share(
            lookup(pad_missing_details(skewed, masters, "k"), masters, "k", "inner")
        )
        < 0.1
    )


def test_row_numbering_distributes_skewed_group_with_one_shuffle(skewed, monkeypatch):
    monkeypatch.setattr("lakeshape.operators.ordering.ROWS_PER_RANGE", 5_000)
    numbered = number_rows(skewed, "id", "n", within="k")
    assert max_partition_share(numbered) < 0.15
    assert executed_plan(numbered).count("Exchange") == 1


def test_top_per_key_limits_rows_before_shuffle(skewed):
    plan = executed_plan(top_per_key(skewed, "k", ["id"], 3, "rank"))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_point_in_time_lookup_avoids_quadratic_join_on_skewed_key(spark):
    # Comparing every probe row with every period would take 40 billion comparisons.
    first_day = F.lit(date(2012, 1, 1))
    df = spark.range(200_000).withColumn("k", F.lit(0))
    probes = df.select("k", F.date_add(first_day, F.expr("int(id % 2000)")).alias("d"))
    start = F.date_add(first_day, F.expr("int(id DIV 100)"))
    periods = df.select(
        "k",
        start.alias("s"),
        F.date_add(start, F.expr("int(id % 100 * 9)")).alias("e"),
        "id",
    )
    result = lookup_valid_on(probes, periods, "k", "d", "s", "e", prefer=["s", "id"])
    assert (
        result.filter(F.col("id") == F.datediff("d", first_day) * 100 + 99).count()
        == 200_000
    )


def test_short_histories_skip_date_binning(spark, like_a_cluster):
    df = spark.range(3_000).selectExpr(
        "id", "id % 1000 AS k", "date_from_unix_date(int(id)) AS d"
    )
    periods = df.selectExpr("k", "d AS s", "d + 1500 AS e", "id")
    result = lookup_valid_on(
        df.select("k", "d"), periods, "k", "d", "s", "e", prefer=["s"]
    )
    assert "_cell" not in executed_plan(result)
    assert result.filter("id = unix_date(d)").count() == 3_000


def test_short_and_long_histories_reuse_one_salted_exchange(skewed, like_a_cluster):
    df = skewed.selectExpr(
        "id", "nullif(k, 1) AS k", "date_from_unix_date(nullif(int(id % 2000), 1)) AS d"
    )
    periods = df.selectExpr("k", "d AS s", "d + 40 AS e", "id")
    plan = executed_plan(
        lookup_valid_on(
            df.select("k", "d"), periods, "k", "d", "s", "e", prefer=["s", "id"]
        )
    )
    salted_exchanges = [
        node
        for node in plan.splitlines()
        if "Exchange hashpartitioning" in node and "_salt" in node
    ]
    assert sorted("ReusedExchange" in node for node in salted_exchanges) == [
        False,
        True,
    ]


def test_filters_and_projections_are_pushed_down_to_scan(
    spark, sample_source, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = executed_plan(covered_duration(spark, sample_source))
    assert "EqualTo(entity,experience)" in plan
    assert (
        "ReadSchema: struct<entity:string,person_id:bigint,statecode:int,start_date:date,end_date:date>"
        in plan
    )


def collect_builders():
    """Yield a pytest parameter for each compute-only job and each dataset builder used by the publishing jobs."""
    for name, job in JOBS.items():
        if "lake" not in inspect.signature(job).parameters:
            yield pytest.param(job, id=name)
    transforms = {mart.dataset: mart.build for mart in (*CRM_MARTS, *OA_MARTS)}
    transforms |= {
        build.__name__: build
        for build in (build_program_dimension, build_track_sales, build_track_buyers)
    }
    for name, build in transforms.items():
        yield pytest.param(
            lambda spark, source, build=build: build(open_tables(spark, source)),
            id=name,
        )


@pytest.mark.parametrize("build", list(collect_builders()))
def test_plan_has_no_cartesian_product_forced_broadcast_or_scalar_python_udf(
    spark, awkward_source, configure, build
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = build(spark, awkward_source)._jdf.queryExecution().executedPlan().toString()
    assert [
        node for node in ("CartesianProduct", "Broadcast", "EvalPython") if node in plan
    ] == []


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    folder = storage.get_shared_folder(spark).removeprefix("file:")
    assert files
    assert all(folder in file for file in files)


def test_range_count_scales_with_table_size_and_plan_stays_compact(spark, monkeypatch):
    monkeypatch.setattr("lakeshape.operators.ordering.ROWS_PER_RANGE", 1)
    plan = (
        number_rows(spark.range(40_000), "id", "n")
        .filter("n > 5")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert ", 40000), " in plan
    assert len(plan) < 50 * 40_000
