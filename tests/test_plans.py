"""Physical plan tests that guard against performance regressions on large data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import DataSet, assert_same_rows, make_sale, get_reference_sql
from tillroll.feeds import CALENDAR, TRANSACTIONS
from tillroll.operators.constraints import find_duplicate_keys
from tillroll.operators.joins import join_skewed
from tillroll.operators.rollup import pruned_to_days, weekly_totals
from tillroll.plans import costs, file_audits, ingest, returns, sales, trends
from tillroll.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]


def test_rollup_prunes_columns_and_shuffles_partial_sums_once(spark, small, plan_of):
    plan = plan_of(
        weekly_totals(
            *(read_table(spark, small.path, feed) for feed in (TRANSACTIONS, CALENDAR))
        )
    )
    assert len([keys for keys in extract_shuffle_keys(plan) if "sku_id" in keys]) == 1
    assert "partial_sum" in plan
    assert "IsNotNull(pos_site_id)" in plan
    assert not re.search("order_id|delivered_at|fsclwk_label", plan)


def test_cleaning_uses_no_shuffles_or_python_udfs(spark, small, plan_of):
    assert not re.search(
        "Exchange|Python", plan_of(ingest.fill_by_type(spark, small.path))
    )


def test_products_are_broadcast_only_within_threshold(spark, large, plan_of, set_conf):
    assert "SortMergeJoin" not in plan_of(
        sales.sales_by_product_level(spark, large.path)
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", "20k")
    assert "SortMergeJoin [sku_id" in plan_of(
        sales.sales_by_product_level(spark, large.path)
    )


def test_top_skus_apply_window_group_limit_before_shuffle(spark, small, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(sales.top_skus_per_department_week(spark, small.path)),
    )


def test_period_to_date_totals_share_one_shuffle(spark, small, plan_of):
    shuffles = extract_shuffle_keys(
        plan_of(trends.period_to_date_sales(spark, small.path))
    )
    assert [keys for keys in shuffles if "sku_id" in keys] == [
        ["sku_id"],
        ["sku_id", "fscldt_id"],
    ]


def test_running_totals_partition_count_scales_with_input_size(
    spark, tmp_path, set_conf
):
    days = [
        {
            "fscldt_id": day,
            "date": date(2024, 3, day),
            "fsclwk_id": day // 2,
            "fsclyr_id": 1,
        }
        for day in (1, 2, 3)
    ]
    transactions = [
        make_sale(sku_id=sku, fscldt_id=day)
        for sku in range(2_000)
        for day in (1, 2, 3)
    ]
    dataset = DataSet.write(tmp_path, fact_transactions=transactions, hier_clnd=days)
    file_bytes = (tmp_path / "fact_transactions.parquet").stat().st_size
    cores = spark.sparkContext.defaultParallelism

    def count_partitions(input_size_mb: int) -> int:
        set_conf(
            "spark.sql.sources.fileCompressionFactor",
            str(input_size_mb * 2**20 / file_bytes),
        )
        totals = (
            trends.period_to_date_sales(spark, dataset.path)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
        assert_same_rows(
            totals.drop_columns("task"),
            dataset.table(get_reference_sql(trends.period_to_date_sales)),
        )
        return len(totals["task"].unique())

    assert (count_partitions(4 * cores), count_partitions(12 * cores)) == (
        cores,
        3 * cores,
    )


def test_sales_costs_join_reuses_aggregation_partitioning(
    spark, large, plan_of, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "200k")
    shuffles = extract_shuffle_keys(
        plan_of(costs.weekly_gross_margin(spark, large.path))
    )
    assert shuffles.count(["sku_id", "fscldt_id"]) == 2


def test_delivery_overlap_deduplicates_records_before_shuffle(spark, small, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(file_audits.delivery_overlap(spark, small.path)),
    )


def test_day_filter_is_pushed_down_to_scan(spark, small, plan_of):
    days_df = spark.range(3, 5).toDF("fscldt_id")
    assert "In(fscldt_id, [3,4])" in plan_of(
        pruned_to_days(read_table(spark, small.path, TRANSACTIONS), days_df)
    )


def test_cube_does_not_expand_sku_totals(spark, small, plan_of):
    (expand_node,) = re.findall(
        "Expand .*", plan_of(sales.sales_cube(spark, small.path))
    )
    assert "sku_id" not in expand_node


@pytest.mark.parametrize(
    "query", [costs.line_cost_as_of, returns.returns_matched_to_sales]
)
def test_only_calendar_joins_have_broadcast_hint(spark, small, capsys, query):
    query(spark, small.path).explain(extended=True)
    hinted_joins = re.findall(
        r"Join .*Hint=\(strategy=broadcast\)", capsys.readouterr().out
    )
    assert hinted_joins and all("fscldt_id" in join for join in hinted_joins)


def test_only_hot_keys_are_salted(spark, plan_of):
    facts_df = spark.range(100_000)
    lookup_df = spark.range(1_000).toDF("key")
    assert "salt" not in plan_of(
        join_skewed(facts_df.selectExpr("id % 1000 AS key"), lookup_df, ["key"])
    )
    assert "salt" in plan_of(
        join_skewed(
            facts_df.selectExpr("if(id % 3 = 0, 7, id) AS key"), lookup_df, ["key"]
        )
    )


def test_find_duplicate_keys_does_not_shuffle_full_rows(spark, small, plan_of):
    shuffles = extract_shuffle_keys(
        plan_of(
            find_duplicate_keys(
                read_table(spark, small.path, TRANSACTIONS), TRANSACTIONS
            )
        )
    )
    assert max(map(len, shuffles)) == len(TRANSACTIONS.key) + 1
