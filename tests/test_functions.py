"""Tests for column functions, including parsing text into typed values and splitting lines into cells."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.cells import header_name, split_cells
from tillroll.functions.measures import ratio, total, total_or_zero
from tillroll.functions.parsing import parse
from tillroll.functions.periods import hour_start, timestamp_literal
from tillroll.functions.predicates import null_safe_isin
from tillroll.operators.frames import literal_rows

# The invalid inputs are synthetic.
PARSE_CASES = {
    "bigint": (
        {"7": 7, "+007": 7, "-9223372036854775808": -(2**63), "5100000001": 5100000001},
        ["9223372036854775808", " 7", "7 ", "7\n", "7.0", "1e3", "٧", "+", "", "0x1F"],
    ),
    "int": ({"2147483647": 2**31 - 1}, ["2147483648"]),
    "decimal(10,2)": (
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "99999999.994": Decimal("99999999.99"),
            "3": 3,
        },
        ["99999999.995", ".5", "5.", "1,5", "1e2", "NaN", "$5"],
    ),
    "boolean": ({"true": True, "FaLsE": False}, ["1", "yes", "t", " true"]),
    "date": (
        {"2024-02-29": date(2024, 2, 29)},
        ["2023-02-29", "2024-2-9", "2024", "0000-01-01", "2024-02-29T"],
    ),
    "timestamp_ntz": (
        {
            "2024-03-10": datetime(2024, 3, 10),
            "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
            "2024-03-10 02:30:00.25Z": datetime(2024, 3, 10, 2, 30, 0, 250000),
            "2024-03-10T22:00:00-05:00": datetime(2024, 3, 11, 3),
            "2024-03-10T00:00:00.000001+05:30": datetime(2024, 3, 9, 18, 30, 0, 1),
            "2024-03-10T00:00:00-00:30": datetime(2024, 3, 10, 0, 30),
        },
        [
            "2024-03-10T24:00:00",
            "2024-03-10T10:00",
            "2024-03-10Z",
            "2024-03-10T10:00:00 UTC",
            "2024-03-10t10:00:00",
        ],
    ),
}


def evaluate(spark, expression: Column, texts) -> dict:
    df = literal_rows(spark, ({"text": text} for text in texts), "text string")
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parse_casts_valid_text_and_returns_null_otherwise(
    spark, set_conf, data_type, ansi
):
    set_conf("spark.sql.ansi.enabled", ansi)
    valid, invalid = PARSE_CASES[data_type]
    expected = valid | dict.fromkeys([*invalid, None])
    assert evaluate(spark, parse("text", data_type), expected) == expected


def test_split_cells_handles_delimiters_and_quotes(spark):
    expected = {
        "a||b|": ["a", "", "b", ""],
        " a | b ": [" a ", " b "],
        '"a|b"|""|c': ["a|b", "", "c"],
        '5" pot|c:\\|x"y"': ['5" pot', "c:\\", 'x"y"'],
        '"say ""hi"""|"c:\\"': ['say "hi"', "c:\\"],
        '"open|b': ['"open', "b"],
        '"' + "x|" * 50_000 + '"|end': ["x|" * 50_000, "end"],
    }
    assert evaluate(spark, split_cells("text"), expected) == expected


def test_header_name_lowercases_ascii_only(spark):
    expected = {
        " SKU_Id ": "sku_id",
        "S\N{KELVIN SIGN}U": "s\N{KELVIN SIGN}u",
        "\tdt": "\tdt",
    }
    assert evaluate(spark, header_name("text"), expected) == expected


def test_totals_are_exact_and_null_only_for_all_null_input(spark):
    df = spark.range(100_001).selectExpr(
        "99999999.99 AS large", "CAST(NULL AS decimal(10,2)) AS absent", "3 AS n"
    )
    measures = [
        total("large", times="n"),
        total("absent"),
        total_or_zero("absent"),
        ratio(F.lit(1), F.count("absent")),
    ]
    assert tuple(df.agg(*measures).first()) == (
        Decimal("99999999.99") * 300_003,
        None,
        0,
        None,
    )


def test_timestamps_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 4, 59, tzinfo=timezone(timedelta(hours=2)))
    df = spark.range(1).withColumn("moment", timestamp_literal(dst_gap_time))
    assert df.select(hour_start("moment")).first()[0] == datetime(2024, 3, 10, 2)


@pytest.mark.parametrize("wanted", [[], [None], [1], [-(2**63), None]])
def test_null_safe_isin_matches_only_listed_values(spark, wanted):
    df = literal_rows(
        spark, ({"id": value} for value in (None, 1, -(2**63))), "id bigint"
    )
    assert {row.id for row in df.filter(null_safe_isin("id", wanted)).collect()} == set(
        wanted
    )
