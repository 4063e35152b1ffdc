"""Generate small test tables with a high density of edge cases and invalid values.

All data is synthetic, and much of the text is intentionally malformed. Ids are drawn from small
ranges so that keys collide, references form chains and cycles, and ties are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tillroll.feeds import (
    ALL_FEEDS,
    CALENDAR,
    COSTS,
    PRODUCT_LEVELS,
    PRODUCTS,
    TRANSACTIONS,
    Feed,
    Field,
)

LABELS = [
    "plain",
    "Plain",
    " padded ",
    "",
    'say "hi", \\ or |',
    "Écru",
    "\uffee",
    "😀",
    "#1",
    "two\nlines\r\n",
]
TIMESTAMP_STRINGS = [
    "2024-03-10T02:30:00",
    "2024-11-03 01:30:00",
    "2024-03-05",
    "2024-03-05T23:59:59.999999Z",
    "2024-03-05T22:00:00.5-05:00",
    "2024-03-06T01:00:00+05:30",
    "2024-03-06T00:10:00-00:30",
    "2999-12-31T23:00:00",
    "1500-01-01T00:00:00",
    "2024-02-30T10:00:00",
    "2024-03-05T24:00:00",
    "2024-03-05T10:00",
    "2024-03-05T10:00:00.1234567",
    "2024-03-05T10:00:00 UTC",
    " 2024-03-05",
    "2024-3-5",
    "",
]
DELIVERY_TIMES = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 1, 14, 23, 59, 59),
    datetime(2025, 1, 15),
    datetime(2025, 2, 1),
]
ORDER_IDS = [0, -3, 2**31, 2**62, *range(1, 60)]
DAY_IDS = [0, *range(101, 131)]

_INTEGER_EDGE_CASES = [
    "+2",
    "-1",
    "003",
    "0",
    "3000000000",
    "9223372036854775808",
    "-9223372036854775808",
    " 1",
    "1.0",
    "٣",
]
_CELL_SAMPLES_BY_TYPE = {
    "bigint": (["1", "2", "3", "4"], _INTEGER_EDGE_CASES),
    "int": (["1", "2"], _INTEGER_EDGE_CASES),
    "decimal": (
        ["1.50", "-2"],
        [
            "1.005",
            "-0.00005",
            "99999999.995",
            "999999.9999",
            "1e3",
            ".5",
            "5.",
            "1,5",
            "NaN",
        ],
    ),
    "boolean": (["true", "false"], ["TRUE", "fAlse", "1", "yes", "t", "true "]),
    "date": (
        ["2024-02-29"],
        ["2023-02-29", "2024-2-1", "2024-02-01T00:00:00", "20240201", "1582-10-10"],
    ),
    "timestamp_ntz": (TIMESTAMP_STRINGS[:3], TIMESTAMP_STRINGS),
    "string": (
        ["SALE", "A", "a"],
        [
            " pad ",
            " ",
            '"a|b"',
            '5" pot',
            ' "x',
            "back\\",
            '"c:\\"',
            "#",
            "é,😀",
            "x" * 300,
        ],
    ),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    growing_feeds = (TRANSACTIONS, COSTS, PRODUCTS)
    return {
        "fact_transactions": generator.with_repeats(
            [generator.transaction() for _ in range(500)]
        ),
        "fact_averagecosts": generator.with_repeats(
            [generator.cost() for _ in range(200)]
        ),
        "hier_clnd": generator.with_repeats(
            [
                generator.day(day_id)
                for day_id in [None, *DAY_IDS[:-2], *generator.sample(DAY_IDS[:-2], 8)]
            ]
        ),
        "hier_prod": generator.with_repeats([generator.product() for _ in range(24)]),
        "hier_possite": generator.with_repeats(
            [generator.node("site_id", "subchnl_id", "chnl_id") for _ in range(7)]
        ),
        "hier_rtlloc": generator.with_repeats(
            [generator.node("str", "dstr", "rgn") for _ in range(6)]
        ),
        "hier_pricestate": [
            {
                "substate_id": key,
                "state_id": generator.maybe(["FP", "fp", "MD", "x" * 11]),
            }
            for key in (
                "1",
                "01",
                "+2",
                " 3",
                "3.0",
                "P",
                None,
                "0",
                "a-very-long-code",
            )
        ],
        "weekly_sales_prior": generator.with_repeats(
            [generator.stored_week() for _ in range(150)]
        ),
        "landing_lines": generator.files(growing_feeds),
        "landing_lookup_lines": generator.files(
            [feed for feed in ALL_FEEDS[:-1] if feed not in growing_feeds]
        ),
        "landing_later_lines": [
            line | {"file_path": f"later/{line['file_path']}"}
            for line in generator.files([COSTS])
        ],
        "hier_clnd_corrections": [
            generator.day(day_id)
            | {"delivered_at": generator.choice(DELIVERY_TIMES[-2:])}
            for day_id in [None, *generator.choices(DAY_IDS[:6], k=8)]
        ],
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, values, null_probability: float = 0.08):
        return None if self.random() < null_probability else self.choice(list(values))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        duplicates = [dict(row) for row in self.choices(rows, k=len(rows) // 5)]
        for duplicate in duplicates[::2]:
            duplicate["delivered_at"] = self.choice(DELIVERY_TIMES)
        return self.sample(rows + duplicates, len(rows) + len(duplicates))

    def label(self) -> str | None:
        return self.maybe([*LABELS, "é" * 255, "y" * 255 + " "])

    def transaction(self) -> dict:
        return {
            "order_id": self.maybe(ORDER_IDS),
            "line_id": self.maybe(range(4)),
            "type": self.maybe(
                ["SALE"] * 12
                + ["Sale", "SALE ", "UNKNOWN", "", "😀" * 50, "x" * 50 + " "]
            ),
            "dt": self.maybe(TIMESTAMP_STRINGS),
            "pos_site_id": self.maybe(range(5)),
            "sku_id": self.maybe([1] * 6 + list(range(16))),
            "fscldt_id": self.maybe(DAY_IDS),
            "price_substate_id": self.maybe([1, 1, 1, 0, 2, 3]),
            "sales_units": self.maybe([1, 1, 2, "0.25", 0, -1, -3]),
            "sales_dollars": self.maybe(
                [10, 10, "19.99", "0.01", 0, -10] * 20 + ["99999999.99", "-99999999.99"]
            ),
            "discount_dollars": self.maybe([0, 0, 5, "2.50", -10]),
            "original_order_id": self.maybe([*ORDER_IDS, 999], 0.3),
            "original_line_id": self.maybe(range(4), 0.3),
            "delivered_at": self.choice(DELIVERY_TIMES),
        }

    def cost(self) -> dict:
        costs = ["1.2345", "1.2345", 2, 0, -1, "999999.9999"]
        return {
            "fscldt_id": self.maybe(DAY_IDS),
            "sku_id": self.maybe(range(6)),
            "average_unit_standardcost": self.maybe(costs, 0.3),
            "average_unit_landedcost": self.maybe(costs, 0.3),
            "delivered_at": self.choice(DELIVERY_TIMES),
        }

    def day(self, day_id: int | None) -> dict:
        # Dates decrease as ids increase, and adjacent ids can have the same date.
        offset = 131 - (day_id or 131)
        period_lengths = {
            "fsclwk_id": 2,
            "fsclmth_id": 5,
            "fsclqrtr_id": 9,
            "ssn_id": 12,
            "fsclyr_id": 16,
        }
        return {
            **{
                field.name: self.maybe(["label", "z" * 51])
                for field in CALENDAR.limited_fields
            },
            **{
                column: self.maybe([(30 - offset) // length] * 8 + [3])
                for column, length in period_lengths.items()
            },
            "fscldt_id": day_id,
            "ly_fscldt_id": self.maybe(DAY_IDS),
            "lly_fscldt_id": self.maybe(DAY_IDS),
            "fsclmoy": self.maybe(range(14)),
            "date": self.maybe(
                date(2024, 2, 25) + timedelta(2 * (offset + shift)) for shift in (0, 1)
            ),
        }

    def product(self) -> dict:
        level_sizes = dict(zip(PRODUCT_LEVELS, (15, 10, 8, 6, 12, 2)))
        return {
            **{
                f"{level}_id": self.maybe(range(-1, size))
                for level, size in level_sizes.items()
            },
            **{f"{level}_label": self.label() for level in PRODUCT_LEVELS},
            "issvc": self.maybe([True, False]),
        }

    def node(self, id_col: str, parent_col: str, root_col: str) -> dict:
        ids = {
            id_col: self.maybe(range(4)),
            parent_col: self.maybe(range(2), 0.3),
            root_col: self.maybe(range(2), 0.3),
        }
        return ids | {
            f"{column.removesuffix('_id')}_label": self.label() for column in ids
        }

    def stored_week(self) -> dict:
        return {
            "pos_site_id": self.randrange(5),
            "sku_id": 1,
            "fsclwk_id": self.randrange(20),
            "price_substate_id": 1,
            "type": "SALE",
            "total_sales_units": self.maybe([1, 2]),
            "total_sales_dollars": self.maybe([10], 0.3),
            "total_discount_dollars": self.maybe([0]),
            "last_updated": self.maybe(DELIVERY_TIMES),
        }

    def files(self, feeds) -> list[dict]:
        lines = []
        for feed in feeds:
            columns = feed.columns
            headers = {
                "d1": columns,
                "_d 2+é%20[*]": [f" {name.upper()} " for name in columns],
                "d3/nested": [
                    columns[1],
                    f'"{columns[0]}"',
                    "",
                    *columns[3:],
                    "added",
                    columns[0],
                ],
                "d4": columns[:-1],
                "blank header": [" "],
                "no header": None,
            }
            for folder, header in headers.items():
                raw_lines = [
                    "|".join(header or []),
                    *(self.line(feed) for _ in range(25)),
                ]
                lines += self.landed(f"{folder}/{feed.file_name}", raw_lines)[
                    header is None :
                ]
            lines += self.landed(
                f"header only/{feed.file_name}", ["|".join(reversed(columns))]
            )
        unmatched_file_lines = [
            "n|x|b|d|t|t|",
            "1|1|true|2024-01-01|2024-01-01",
            f"-2|{'9' * 400}.5|FALSE||2024-01-01 10:00:00",
        ]
        lines += self.landed(f"d1/old.{feeds[0].file_name}", unmatched_file_lines)
        return self.sample(lines, len(lines))

    def landed(self, file_path: str, raw_lines: list[str]) -> list[dict]:
        landing_times = self.sample(
            [datetime(2024, 6, 30), datetime(2024, 7, 1), datetime(2024, 8, 1)], 2
        )
        if file_path.startswith("d4/"):
            landing_times = [datetime(2024, 12, 1), datetime(2025, 1, 1)]
        return [
            {
                "file_path": file_path,
                "line_no": line_no,
                "line_text": text,
                "landed_at": self.choice(landing_times),
            }
            for line_no, text in enumerate(raw_lines, 1)
        ]

    def line(self, feed: Feed) -> str:
        cells = [self.cell(field) for field in feed.fields]
        malformed_rows = [
            cells[: self.randrange(1, len(cells))],
            [*cells, ""],
            [*cells, "x", '"y|z"'],
            feed.columns,
        ]
        return "|".join(
            self.choice(
                [cells] * 16
                + malformed_rows
                + [[""], ["   "], ["", ""], ["TRAILER", "25"]]
            )
        )

    def cell(self, field: Field) -> str:
        typical_values, edge_cases = _CELL_SAMPLES_BY_TYPE[field.type.partition("(")[0]]
        boundary_values = (
            ["😀" * field.max_length, "x" * field.max_length + " "]
            if field.max_length
            else []
        )
        return self.choice(
            typical_values
            if self.random() < 0.75
            else [*edge_cases, *boundary_values, "", '""', f'"{typical_values[0]}"']
        )
