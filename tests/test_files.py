"""Test reading and writing delivered files and cleaned CSV output. All malformed lines are synthetic."""

import csv
import gzip
import os
import random
import re
from collections import Counter
from datetime import datetime
from urllib.parse import unquote, urlparse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import bag, write_gzip_lines, create_df, list_data_files
from tillroll.feeds import HOLIDAYS, STOCK_LOCATIONS
from tillroll.operators.frames import literal_rows
from tillroll.session import temporary_settings
from tillroll.sources.csv_folders import read_csv, write_csv
from tillroll.sources.deliveries import (
    find_files,
    read_lines,
    read_records,
    restore_files,
)
from tillroll.sources.landing import parse_records


def read_holiday_records(spark, root):
    return read_records(spark, find_files(spark, str(root)), HOLIDAYS).select(
        HOLIDAYS.columns
    )


def test_finds_files_by_name_recursively(spark, tmp_path):
    subdirs = [
        ".",
        "night 1",
        "a/b=c/[1] {x}*%41+",
        "_late",
        "a/.hidden/x/_again",
        "_b=c",
        "納品" * 8,
    ]
    for subdir in subdirs:
        write_gzip_lines(
            tmp_path / subdir / "hier.hldy.dlm.gz", "hldy_id|hldy_label", f"H|{subdir}"
        )
    write_gzip_lines(tmp_path / "old.hier.hldy.dlm.gz", "hldy_id|hldy_label", "H|stray")
    write_gzip_lines(tmp_path / STOCK_LOCATIONS.file_name, "loc", "1")
    assert bag(read_holiday_records(spark, tmp_path), "hldy_label") == Counter(
        (subdir,) for subdir in subdirs
    )


def test_maps_columns_by_position_regardless_of_header(spark, tmp_path):
    lines = [
        "hldy_label|hldy_id",
        "long|b|c",
        "short",
        "",
        "   ",
        '"a|b"|""',
        " a | b ",
    ]
    write_gzip_lines(tmp_path / HOLIDAYS.file_name, *lines, line_end="\r\n")
    expected = [("long", "b"), ("short", None), ("a|b", None), (" a ", " b ")]
    assert bag(read_holiday_records(spark, tmp_path)) == Counter(expected)


def test_malformed_quoting_does_not_affect_other_lines(spark, tmp_path):
    write_gzip_lines(
        tmp_path / HOLIDAYS.file_name,
        "header",
        '1|"never closed',
        '2|"a"b"|c',
        "3|fine",
        "4" + "|" * 30_000,
    )
    records = dict(read_holiday_records(spark, tmp_path).collect())
    assert sorted(records) == ["1", "2", "3", "4"]
    assert records["3"] == "fine"


def test_reading_files_and_parsing_lines_return_same_records(spark, tmp_path):
    texts = [
        "header",
        'a"b|c\\',
        "",
        '"x|y"|"say ""hi"""',
        '""|',
        "only",
        '"c:\\"| "q"',
    ]
    for subdir in ("one", "two"):
        write_gzip_lines(tmp_path / subdir / HOLIDAYS.file_name, *texts)
        os.utime(tmp_path / subdir / HOLIDAYS.file_name, (0, 86_400))
    lines_df = read_lines(spark, find_files(spark, str(tmp_path)))
    assert bag(lines_df) == Counter(
        (f"{subdir}/{HOLIDAYS.file_name}", line_no, text, datetime(1970, 1, 2))
        for subdir in ("one", "two")
        for line_no, text in enumerate(texts, 1)
    )
    assert bag(parse_records(lines_df, HOLIDAYS), *HOLIDAYS.columns) == bag(
        read_holiday_records(spark, tmp_path)
    )


def test_restores_large_file_as_ordered_parts_with_headers(spark, tmp_path):
    texts = ["hldy_id|hldy_label", *(f'{i}| "é" ' for i in range(24))]
    file_path = f"../night 1/{HOLIDAYS.file_name}"
    rows = [
        {"file_path": file_path, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]
    restore_files(
        create_df(spark, "landing_lines", rows[::-1]), str(tmp_path), lines_per_part=10
    )

    files = find_files(spark, str(tmp_path))
    assert [file.file_path for file in files] == [file_path] * 3
    parts = [
        gzip.open(unquote(urlparse(file.uri).path)).read().decode().splitlines()
        for file in files
    ]
    parts.sort(key=lambda part: texts.index(part[1]))
    assert {part[0] for part in parts} == {texts[0]}
    assert [line for part in parts for line in part[1:]] == texts[1:]
    assert bag(read_lines(spark, files), "line_no", "line_text") == Counter(
        enumerate(texts, 1)
    )


def test_files_and_tables_handle_control_characters_and_long_lines(spark, tmp_path):
    texts = [
        "",
        "\t",
        "\x01",
        "cr|SA\rLE",
        "last|cr\r",
        "wide|kept" + "|" * 300_000,
        "  ",
    ]
    expected = Counter(
        [
            ("\t", None),
            ("\x01", None),
            ("cr", "SA\rLE"),
            ("last", "cr\r"),
            ("wide", "kept"),
        ]
    )
    file_path = f"{'納品' * 200}/{HOLIDAYS.file_name}"
    rows = [
        {"file_path": file_path, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]
    lines_df = create_df(spark, "landing_lines", rows)
    write_gzip_lines(
        tmp_path / "delivered" / HOLIDAYS.file_name, *texts, line_end="\r\n"
    )
    restore_files(lines_df, str(tmp_path / "restored"))

    assert bag(parse_records(lines_df, HOLIDAYS), *HOLIDAYS.columns) == expected
    assert bag(read_holiday_records(spark, tmp_path / "delivered")) == expected
    assert bag(read_holiday_records(spark, tmp_path / "restored")) == expected
    assert [
        file.file_path for file in find_files(spark, str(tmp_path / "restored"))
    ] == [file_path]


def test_assigns_line_numbers_without_shuffle_regardless_of_scan_partitioning(
    spark, tmp_path, capsys
):
    for i in range(5):
        write_gzip_lines(tmp_path / str(i) / HOLIDAYS.file_name, "header", f"{i}|x")
    with temporary_settings(
        spark,
        {"spark.sql.files.maxPartitionNum": 1, "spark.sql.files.openCostInBytes": 0},
    ):
        records_df = read_records(spark, find_files(spark, str(tmp_path)), HOLIDAYS)
        assert bag(records_df, "hldy_id", "line_no") == Counter(
            (str(i), 2) for i in range(5)
        )
    records_df.explain()
    assert not re.search("Exchange|Python", capsys.readouterr().out)


def test_large_files_in_skewed_delivery_are_spread_across_tasks(spark, tmp_path):
    rng = random.Random(1)
    for i, num_records in enumerate([4_000] * 3 + [1] * 27):
        lines = [f"{i}|{rng.randbytes(100).hex()}" for _ in range(num_records)]
        write_gzip_lines(tmp_path / str(i) / HOLIDAYS.file_name, "header", *lines)
    rows_per_task = bag(
        read_holiday_records(spark, tmp_path).withColumn(
            "task", F.spark_partition_id()
        ),
        "task",
    )
    assert rows_per_task.total() == 12_027
    assert max(rows_per_task.values()) < 12_000


def test_exported_files_are_compatible_with_standard_csv_reader(spark, tmp_path):
    df = spark.range(2, numPartitions=2).selectExpr(
        "id",
        """' a "b", c' AS label""",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00' + make_dt_interval(0, 0, 0, id / 2) AS dt",
    )
    write_csv(df, str(tmp_path))
    rows_by_file = [
        list(csv.reader(gzip.open(path, "rt")))
        for path in sorted(list_data_files(tmp_path))
    ]
    assert rows_by_file == [
        [["id", "label", "dt"], ["0", ' a "b", c', "2024-03-10 02:30:00"]],
        [["id", "label", "dt"], ["1", ' a "b", c', "2024-03-10 02:30:00.5"]],
    ]


_CELL_STRATEGY = st.none() | st.text('a ,"\\|\r\n\t#\0\ufeffé😀', max_size=6)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_CELL_STRATEGY, _CELL_STRATEGY), min_size=30, max_size=60))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, pairs):
    output_dir = str(tmp_path_factory.mktemp("csv"))
    schema = "a string, b string"
    write_csv(
        literal_rows(spark, ({"a": a, "b": b} for a, b in pairs), schema), output_dir
    )
    assert bag(read_csv(spark, output_dir, schema)) == Counter(
        (a or None, b or None) for a, b in pairs
    )
