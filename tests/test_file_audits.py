"""Test audits and repairs of delivered files against hand-computed results. All input lines are synthetic."""

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import DataSet, bag, create_df
from tillroll.feeds import ALL_FEEDS, COSTS, HOLIDAYS, TRANSACTIONS
from tillroll.functions.parsing import parse
from tillroll.operators import line_checks
from tillroll.operators.frames import literal_rows
from tillroll.plans.file_audits import delivery_overlap
from tillroll.plans.ingest import ingest_by_header

TYPED_FIELDS = {
    field.type: field
    for feed in ALL_FEEDS
    for field in feed.fields
    if field.type != "string"
}


def landed(path: str, *texts: str, day: int = 1) -> list[dict]:
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "line_text": text,
            "landed_at": datetime(2024, 3, day),
        }
        for line_no, text in enumerate(texts, 1)
    ]


@pytest.mark.parametrize("data_type", TYPED_FIELDS)
def test_text_matching_valid_cell_pattern_always_parses(spark, data_type):
    pattern = line_checks.sound_cell_pattern(TYPED_FIELDS[data_type]).replace("?+", "?")
    texts = set()

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    def collect_examples(text):
        texts.add(text)

    collect_examples()
    cells_df = literal_rows(
        spark, ({"text": text} for text in texts if text), "text string"
    )
    assert cells_df.count() >= 2
    assert cells_df.filter(parse("text", data_type).isNull()).collect() == []


def test_detects_single_invalid_boundary_value_in_otherwise_valid_record(spark):
    valid_record = dict(
        zip(
            TRANSACTIONS.columns,
            "1|1|SALE|2024-03-04T10:00:00|7|8|1|1|1.00|-10.00|0||".split("|"),
        )
    )
    expected_problems = {
        ("order_id", str(2**63 - 1)): None,
        ("order_id", str(2**63)): "range",
        ("sales_dollars", "99999999.99"): None,
        ("sales_dollars", "99999999.995"): "range",
        ("sales_dollars", "100000000"): "range",
        ("sales_dollars", "1."): "format",
        ("dt", "2024-02-29T23:59:59"): None,
        ("dt", "2023-02-29T10:00:00"): "format",
        ("dt", "2024-04-31T10:00:00"): "format",
        ("dt", "2024-13-01T10:00:00"): "format",
        ("dt", "2024-03-04T24:00:00"): "format",
        ("original_line_id", "٣"): "format",
    }
    texts = [
        "|".join((valid_record | {column: text}).values())
        for column, text in expected_problems
    ]
    lines_df = create_df(
        spark, "landing_lines", landed(TRANSACTIONS.file_name, "header", *texts)
    )
    actual = bag(
        line_checks.invalid_cells(lines_df), "column_name", "cell_value", "problem"
    )
    assert actual == Counter(
        (*cell, problem) for cell, problem in expected_problems.items() if problem
    )


def test_length_limits_count_code_points_and_quoted_pipes_are_not_delimiters(spark):
    texts = [
        f"a|{'😀' * 100}",
        f"b|{'😀' * 101}",
        f'c|"{"x" * 100}"',
        f"|{'x' * 101}",
        '"d|e"',
        'f|"g|h"',
    ]
    lines_df = create_df(
        spark, "landing_lines", landed(HOLIDAYS.file_name, "header", *texts)
    )
    assert bag(line_checks.overlong_delivered_cells(lines_df), "line_no") == Counter(
        [(3,)]
    )
    assert bag(line_checks.ragged_records(lines_df), "line_no", "problem") == Counter(
        [(6, "short")]
    )


def test_resolves_columns_by_header_name_with_positional_fallback(spark, tmp_path):
    files = {
        "swapped": [
            "sku_id|FSCLDT_ID|average_unit_landedcost|average_unit_standardcost",
            "2|1|4|3",
        ],
        "renamed": ["fscldt_id|item_no|standard|landed", "1|2|3|4"],
        "shifted": [
            "till|fscldt_id|sku_id|average_unit_standardcost|average_unit_landedcost",
            "9|1|2|3|4",
        ],
        "lacking": ["fscldt_id|sku_id|average_unit_landedcost", "1|2|4"],
    }
    lines = [
        line
        for subdir, texts in files.items()
        for line in landed(f"{subdir}/{COSTS.file_name}", *texts)
    ]
    costs_df = ingest_by_header(
        spark, DataSet.write(tmp_path, landing_lines=lines).path, COSTS
    )
    assert bag(costs_df, *COSTS.columns) == Counter(
        {(1, 2, 3, 4): 3, (1, 2, Decimal(0), 4): 1}
    )


def test_redelivered_file_has_no_new_records(spark, tmp_path):
    original, redelivered, header_only = (
        f"{subdir}/{COSTS.file_name}" for subdir in "cba"
    )
    lines = [
        *landed(original, "header", "1|1|1|1", "1|2|1|1", "1|2|1|1"),
        *landed(redelivered, "header", "1|2|1|1", "", "1|1|1|1", day=2),
        *landed(header_only, "header", day=3),
    ]
    overlap_df = delivery_overlap(
        spark, DataSet.write(tmp_path, landing_lines=lines).path
    ).drop("feed")
    assert bag(overlap_df) == Counter(
        [(original, 3, 2, 1), (redelivered, 2, 0, 2), (header_only, 0, 0, 0)]
    )
