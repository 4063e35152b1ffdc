"""Test the audit, merge, follow and query CLI commands. All input lines are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    bag,
    write_gzip_lines,
    make_sale,
)
from tillroll.cli import main
from tillroll.feeds import STOCK_LOCATIONS
from tillroll.jobs.weekly import open_weekly_table
from tillroll.plans.weekly_sql import WEEKLY_SALES_AFTER_CORRECTIONS
from tillroll.streaming.totals import WeeklySalesAggregator


def test_audit_counts_and_writes_each_finding_type(spark, tmp_path, capsys):
    lines = [
        "loc|name|loctype|loctype_label",
        "1|a|1|b",
        "2|short",
        "three|a|1.5|b",
        f"4|{'x' * 256}|1|b",
    ]
    write_gzip_lines(tmp_path / "in" / STOCK_LOCATIONS.file_name, *lines)
    main(["audit", str(tmp_path / "in"), str(tmp_path / "findings")])
    expected_output = [
        "header_drift: 1",
        "ragged_records: 1",
        "invalid_cells: 2",
        "overlong_cells: 1",
    ]
    assert capsys.readouterr().out.splitlines() == expected_output
    assert (
        spark.read.parquet(str(tmp_path / "findings" / "ragged_records.parquet"))
        .first()
        .line_no
        == 3
    )


def test_merging_overlapping_deliveries_counts_each_line_once(spark, awkward, tmp_path):
    main(
        ["merge", awkward.path, str(tmp_path), "--batch", "1", "--since", "2025-01-15"]
    )
    main(["merge", awkward.path, str(tmp_path), "--batch", "2"])
    weekly_df = open_weekly_table(spark, str(tmp_path / "weekly_sales")).read()
    assert_same_rows(
        weekly_df.drop("last_updated"), awkward.table(WEEKLY_SALES_AFTER_CORRECTIONS)
    )


def test_stream_processes_each_new_file_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "tables" / "fact_transactions.parquet"
    source_dir.mkdir(parents=True)
    calendar = create_arrow_table("hier_clnd", [{"fscldt_id": 1, "fsclwk_id": 11}])
    pq.write_table(calendar, tmp_path / "tables" / "hier_clnd.parquet")
    for dollars in (10, 5):
        pq.write_table(
            create_arrow_table("fact_transactions", [make_sale(sales_dollars=dollars)]),
            source_dir / f"{dollars}",
        )
        main(
            [
                "follow",
                "weekly-sales",
                str(tmp_path / "tables"),
                str(tmp_path / "state"),
            ]
        )
    weekly_df = WeeklySalesAggregator(
        spark, str(tmp_path / "state"), spark.createDataFrame(calendar)
    ).read()
    assert bag(weekly_df, "fsclwk_id", "total_sales_dollars") == Counter([(11, 15)])


def test_query_accepts_typed_parameters(spark, small, tmp_path):
    main(
        [
            "query",
            "top_skus_per_department_week",
            small.path,
            "--set",
            "top=2",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert set(bag(spark.read.parquet(str(tmp_path / "top")), "sales_rank")) == {
        (1,),
        (2,),
    }


@pytest.mark.parametrize("assignment", ["top=many", "bottom=2", "data_dir=elsewhere"])
def test_invalid_parameter_error_lists_valid_parameters(small, assignment):
    with pytest.raises(SystemExit, match="The parameters are: top"):
        main(["query", "top_skus_per_department_week", small.path, "--set", assignment])
