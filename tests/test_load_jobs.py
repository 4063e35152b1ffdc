"""Tests for the cleaning, staging and nightly jobs, focusing on recovery and idempotency. All data is synthetic."""

import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import bag, write_gzip_lines, stopped_before, list_data_files
from tillroll.cli import main
from tillroll.feeds import ALL_FEEDS, CALENDAR, COSTS, PRICE_STATES, TRANSACTIONS
from tillroll.jobs.ingest import IngestSummary, clean_deliveries, read_cleaned
from tillroll.jobs.new_files import load_new_files, loaded_files
from tillroll.jobs.nightly import refresh_from_staging, run_nightly
from tillroll.jobs.staging import RowCountError, Staging
from tillroll.operators.cleaning import FillPolicy
from tillroll.session import unique_name
from tillroll.sources.batch_table import ReusedBatchError
from tillroll.sources.deliveries import list_files

HEADER = "|".join(TRANSACTIONS.columns)
TOO_LONG = "x" * 51


def line(
    order_id: object,
    kind: str = "SALE",
    site: object = 7,
    day: int = 1,
    dollars: str = "10.00",
) -> str:
    return f"{order_id}|1|{kind}|2024-03-04T10:00:00|{site}|8|{day}|1|1|{dollars}|0||"


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    sales = [line(5_000_000_001), line(2, site=""), line("n/a"), line(4, TOO_LONG)]
    write_gzip_lines(inbox_dir / TRANSACTIONS.file_name, HEADER, *sales)
    write_gzip_lines(inbox_dir / COSTS.file_name, "header", "1|8|1.00005|oops")
    write_gzip_lines(
        inbox_dir / CALENDAR.file_name, "header", "1|Day 1|11", "2|Day 2|12"
    )
    return inbox_dir


@pytest.fixture
def staging(spark, tmp_path) -> Staging:
    return Staging(
        spark,
        str(tmp_path / "warehouse"),
        unique_name("staging"),
        [TRANSACTIONS, PRICE_STATES],
    )


def test_cleaning_resumes_after_failing_on_truncated_file(spark, inbox, tmp_path):
    output_dir = tmp_path / "cleaned"
    feeds = [TRANSACTIONS, COSTS, CALENDAR]
    costs_path = inbox / COSTS.file_name
    original_bytes = costs_path.read_bytes()
    costs_path.write_bytes(original_bytes[:-12])
    with pytest.raises((PySparkException, Py4JJavaError)):
        clean_deliveries(spark, str(inbox), str(output_dir), feeds, workers=1)
    committed_files = list_data_files(output_dir)
    assert {path.parent.name for path in committed_files} == {TRANSACTIONS.name}

    costs_path.write_bytes(original_bytes)
    assert clean_deliveries(spark, str(inbox), str(output_dir), feeds, workers=1) == [
        IngestSummary(
            TRANSACTIONS.name, run=1, records_read=4, rows_dropped=1, cells_filled=7
        ),
        IngestSummary(
            COSTS.name, run=2, records_read=1, rows_dropped=0, cells_filled=1
        ),
        IngestSummary(
            CALENDAR.name, run=2, records_read=2, rows_dropped=0, cells_filled=36
        ),
    ]
    assert committed_files.items() <= list_data_files(output_dir).items()
    assert bag(read_cleaned(spark, str(output_dir), COSTS)) == Counter(
        [(1, 8, Decimal("1.0001"), 0)]
    )


@pytest.mark.parametrize(
    ("policy", "sites"), [(FillPolicy.TYPED, [0, 7]), (FillPolicy.STRINGS_ONLY, [7])]
)
def test_fill_policy_controls_inclusion_of_sales_with_null_site(
    spark, inbox, tmp_path, policy, sites
):
    paths = str(inbox), str(tmp_path / "cleaned"), str(tmp_path / "warehouse")
    weekly_df = run_nightly(
        spark, *paths, schema=unique_name("staging"), policy=policy
    ).read()
    assert sorted(row.pos_site_id for row in weekly_df.collect()) == sites


def test_nightly_job_is_idempotent_and_appends_next_batch(spark, inbox, tmp_path):
    schema = unique_name("staging")
    output_dirs = [str(tmp_path / "cleaned"), str(tmp_path / "warehouse")]
    write_gzip_lines(
        tmp_path / "next" / TRANSACTIONS.file_name,
        HEADER,
        line(5, dollars="0.50"),
        line(6, day=2),
    )
    write_gzip_lines(
        tmp_path / "next" / CALENDAR.file_name, "header", "1|Day 1 again|11"
    )
    for _ in range(2):
        main(["nightly", str(inbox), *output_dirs, "--batch", "1", "--schema", schema])
    feed_args = ["--feeds", TRANSACTIONS.name]
    main(
        [
            "nightly",
            str(tmp_path / "next"),
            *output_dirs,
            "--batch",
            "2",
            "--schema",
            schema,
            *feed_args,
        ]
    )
    weekly_rows = bag(
        spark.table(f"{schema}.weekly_sales"),
        "pos_site_id",
        "fsclwk_id",
        "total_sales_dollars",
    )
    assert weekly_rows == Counter([(7, 11, Decimal("10.50")), (0, 11, 10), (7, 12, 10)])
    assert {table.name for table in spark.catalog.listTables(schema)} >= {
        feed.name for feed in ALL_FEEDS
    }
    staged_rows = bag(spark.table(f"{schema}.fact_transactions"), "order_id", "dt")
    assert staged_rows == Counter(
        (order, datetime(2024, 3, 4, 10)) for order in (5_000_000_001, 2, 5, 6)
    )


def test_refresh_rebuilds_only_weeks_with_new_sales_or_calendar_days(
    spark, tmp_path, caplog
):
    staging = Staging(
        spark,
        str(tmp_path / "warehouse"),
        unique_name("staging"),
        [TRANSACTIONS, CALENDAR],
    )

    def load_and_refresh(
        run_number: int, sales: list[str], days: list[str], full: bool = False
    ) -> dict:
        write_gzip_lines(
            tmp_path / "in" / str(run_number) / TRANSACTIONS.file_name, HEADER, *sales
        )
        write_gzip_lines(
            tmp_path / "in" / str(run_number) / CALENDAR.file_name, "header", *days
        )
        for feed in staging.feeds:
            load_new_files(staging, feed, list_files(spark, str(tmp_path / "in")))
        weekly_rows = (
            refresh_from_staging(staging, datetime(2024, 4, run_number), full=full)
            .read()
            .collect()
        )
        return {
            row.fsclwk_id: (row.total_sales_dollars, row.last_updated.day)
            for row in weekly_rows
        }

    initial_sales = [line(1), line(2, day=2), line(3, day=3)]
    assert load_and_refresh(1, initial_sales, ["1|Day 1|11", "2|Day 2|12"]) == {
        11: (10, 1),
        12: (10, 1),
    }
    assert load_and_refresh(2, [line(4, day=2)], ["3|Day 3|13"]) == {
        11: (10, 1),
        12: (20, 2),
        13: (10, 2),
    }
    assert load_and_refresh(3, [], []) == {11: (10, 1), 12: (20, 2), 13: (10, 2)}
    assert load_and_refresh(4, [], [], full=True) == {
        11: (10, 4),
        12: (20, 4),
        13: (10, 4),
    }
    assert "listed more than once" not in caplog.text
    assert load_and_refresh(5, [], ["1|Day 1 again|11"]) == {
        11: (20, 5),
        12: (20, 4),
        13: (10, 4),
    }
    assert "listed more than once" in caplog.text


def test_cleaning_rejects_rerun_with_different_files_or_policy(spark, inbox, tmp_path):
    output_dir = str(tmp_path / "cleaned")
    clean_deliveries(spark, str(inbox), output_dir, [COSTS])
    with pytest.raises(ValueError, match="another policy"):
        clean_deliveries(
            spark, str(inbox), output_dir, [COSTS], policy=FillPolicy.STRINGS_ONLY
        )
    write_gzip_lines(inbox / "late" / COSTS.file_name, "header", "2|8|1|1")
    with pytest.raises(ValueError, match="other files"):
        clean_deliveries(spark, str(inbox), output_dir, [COSTS])


def test_nightly_steps_run_as_separate_cli_commands(spark, inbox, tmp_path, capsys):
    cleaned, warehouse, report = (
        str(tmp_path / name) for name in ("cleaned", "warehouse", "report")
    )
    schema = ["--schema", unique_name("staging")]
    feeds = ["--feeds", TRANSACTIONS.name, CALENDAR.name]
    main(["clean", str(inbox), cleaned, *feeds])
    main(["load", cleaned, warehouse, "--batch", "1", *schema, *feeds])
    main(["verify", warehouse, *schema])
    main(["refresh", warehouse, *schema])
    main(["compact", warehouse, *schema])
    main(
        [
            "sql",
            warehouse,
            f"SELECT sum(total_sales_dollars) || ' sold' FROM {schema[1]}.weekly_sales",
            *schema,
        ]
    )
    main(["query", "price_state_mix", warehouse, "--output", report])
    main(["list"])
    stdout = capsys.readouterr().out
    for expected in ("fact_transactions: 2 rows", "too_long", "version 1", "version 2"):
        assert expected in stdout
    assert "20.00 sold" in stdout and "sales_cube: Give" in stdout
    assert bag(
        spark.read.parquet(report), "fsclwk_id", "total_sales_dollars"
    ) == Counter([(11, 20)])


def test_crawl_loads_each_feed_into_one_table(spark, tmp_path):
    write_gzip_lines(
        tmp_path / "in" / "a" / COSTS.file_name,
        "Id|id|| When |É|é",
        "1|1.5|x|2024-01-01T10:00:00|a|b",
    )
    write_gzip_lines(
        tmp_path / "in" / "b" / COSTS.file_name,
        "when|a `b`.c|ID",
        "2024-01-02|true|2.5",
    )
    write_gzip_lines(tmp_path / "in" / "stray.dlm.gz", "Id", "one")
    schema = unique_name("crawled")
    for _ in range(2):
        main(
            [
                "crawl",
                str(tmp_path / "in"),
                str(tmp_path / "catalog"),
                "--schema",
                schema,
            ]
        )
    tables = {
        table.name
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary
    }
    assert tables == {COSTS.name, "inferred_columns"}
    costs_df = spark.table(f"{schema}.{COSTS.name}")
    types = {
        "id": "double",
        "when": "timestamp_ntz",
        "a `b`.c": "boolean",
        "É": "string",
        "é_": "string",
    }
    assert costs_df.dtypes == list(types.items())
    records = [
        (1.0, datetime(2024, 1, 1, 10), None, "a", "b"),
        (2.5, datetime(2024, 1, 2), True, None, None),
    ]
    assert bag(costs_df) == Counter(records)
    assert spark.table(f"{schema}.inferred_columns").count() == 10


def test_nightly_error_log_records_source_file_and_line(
    spark, inbox, staging, tmp_path
):
    write_gzip_lines(inbox / "late" / TRANSACTIONS.file_name, HEADER, "", "|x|SALE")
    for path in inbox.rglob("*.gz"):
        os.utime(path, (0, 86_400))
    run_nightly(
        spark,
        str(inbox),
        str(tmp_path / "cleaned"),
        staging.folder.path,
        schema=staging.schema,
    )
    first_file = TRANSACTIONS.file_name
    late_file = f"late/{TRANSACTIONS.file_name}"
    landed_at = datetime(1970, 1, 2)
    columns = (
        "file_path",
        "line_no",
        "landed_at",
        "column_name",
        "reason",
        "cell_value",
        "line_text",
    )
    assert bag(staging.errors(), *columns) == Counter(
        [
            (first_file, 4, landed_at, "order_id", "invalid_key", "n/a", line("n/a")),
            (first_file, 5, landed_at, "type", "too_long", TOO_LONG, line(4, TOO_LONG)),
            (late_file, 3, landed_at, "order_id", "missing_key", None, "|x|SALE"),
            (late_file, 3, landed_at, "line_id", "invalid_key", "x", "|x|SALE"),
        ]
    )
    assert bag(staging.table(TRANSACTIONS).read(), "file_path", "line_no") == Counter(
        [(first_file, 2), (first_file, 3)]
    )


def test_load_rejects_batch_number_reused_for_different_source(
    spark, staging, tmp_path
):
    for run_name in ("first", "second"):
        write_gzip_lines(
            tmp_path / run_name / TRANSACTIONS.file_name, HEADER, line(1, kind=run_name)
        )
        clean_deliveries(
            spark,
            str(tmp_path / run_name),
            str(tmp_path / f"{run_name}-cleaned"),
            [TRANSACTIONS],
        )
    staging.load_cleaned(str(tmp_path / "first-cleaned"), 1, [TRANSACTIONS])
    with pytest.raises(ReusedBatchError):
        staging.load_cleaned(str(tmp_path / "second-cleaned"), 1, [TRANSACTIONS])


def test_load_fails_when_row_count_differs_from_ingest_summary(
    spark, inbox, staging, tmp_path
):
    clean_deliveries(spark, str(inbox), str(tmp_path / "cleaned"), [TRANSACTIONS])
    write_gzip_lines(
        tmp_path / "cleaned" / TRANSACTIONS.name / "stray.csv.gz",
        HEADER.replace("|", ","),
        "9,9",
    )
    with pytest.raises(RowCountError):
        staging.load_cleaned(str(tmp_path / "cleaned"), 1, [TRANSACTIONS])


def test_day_filter_scans_only_matching_batches(spark, staging, tmp_path):
    for day in (1, 2, 3):
        write_gzip_lines(
            tmp_path / "in" / str(day) / TRANSACTIONS.file_name,
            HEADER,
            line(day, day=day),
        )
    load_new_files(
        staging, TRANSACTIONS, list_files(spark, str(tmp_path / "in")), files_per_load=1
    )
    assert bag(loaded_files(staging, TRANSACTIONS), "run") == Counter({(1,): 3})
    filtered_df = staging.transactions_on(spark.range(2, 3).toDF("fscldt_id"))
    assert bag(filtered_df, "order_id") == Counter([(2,)])
    assert [path.split("/")[-2] for path in filtered_df.inputFiles()] == ["batch=2"]


def test_row_exceeding_max_length_is_logged_in_full_and_counted_once(spark, staging):
    df = spark.sql(
        f"VALUES ('1', '{'é' * 50}', NULL, 'ok'), ('2', '{TOO_LONG}', 'FP', '{'y' * 50} ')"
    )
    staging.load(PRICE_STATES, df.toDF(*PRICE_STATES.columns), batch=3)
    assert bag(staging.read(PRICE_STATES), "substate_id") == Counter([("1",)])
    errors = bag(
        staging.errors(),
        "feed",
        "row_key",
        "error_no",
        "column_name",
        F.length("cell_value"),
    )
    assert errors == Counter(
        [
            ("hier_pricestate", "2", 1, "substate_label", 51),
            ("hier_pricestate", "2", 2, "state_label", 51),
        ]
    )
    assert '"state_id":"FP"' in staging.latest_errors().first().rejected_row
    staging.check_counts({PRICE_STATES.name: 2}, batch=3)
    with pytest.raises(RowCountError):
        staging.check_counts({PRICE_STATES.name: 3}, batch=3)


def test_new_schema_registers_previously_staged_data(spark, inbox, staging):
    load_new_files(staging, TRANSACTIONS, list_files(spark, str(inbox)))
    reopened = Staging(
        spark, staging.folder.path, unique_name("staging"), [TRANSACTIONS]
    )
    assert spark.table(reopened.name_of(TRANSACTIONS.name)).count() == 2
    assert (
        spark.table(reopened.name_of("load_errors")).count()
        == reopened.errors().count()
        == 2
    )


@pytest.mark.parametrize(
    "unreached", ["loaded_files", "load_errors", "fact_transactions.parquet/batch"]
)
def test_files_load_exactly_once_after_failure_at_any_commit(
    spark, inbox, staging, unreached
):
    with stopped_before(unreached):
        load_new_files(staging, TRANSACTIONS, list_files(spark, str(inbox)))
    assert staging.read(TRANSACTIONS).isEmpty()

    write_gzip_lines(inbox / "later" / TRANSACTIONS.file_name, HEADER, line(2))
    for _ in range(2):
        load_new_files(staging, TRANSACTIONS, list_files(spark, str(inbox)))
    assert bag(staging.read(TRANSACTIONS), "order_id") == Counter(
        [(5_000_000_001,), (2,), (2,)]
    )
    assert bag(staging.errors(), "reason") == Counter([("invalid_key",), ("too_long",)])
    assert loaded_files(staging, TRANSACTIONS).count() == 2
