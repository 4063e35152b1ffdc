"""Tests for each report on five synthetic transactions, with expected results computed by hand rather than by SQL.

One sale is duplicated and later returned, one row has null IDs, day 1 maps to two weeks, and SKU 1 maps to two
departments.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from tests.support import DataSet, bag, make_sale
from tillroll.plans.sales_audits import weekly_sales_outliers
from tillroll.queries import all_queries

MARCH = {day: date(2024, 3, day) for day in range(1, 9)}
PERIODS = {"fsclmth_id": 21, "fsclqrtr_id": 31, "ssn_id": 41, "fsclyr_id": 51}
SALES = "fact_transactions"
COSTS = "fact_averagecosts"


def product(sku: int, department: int, label: str | None) -> dict:
    levels = {
        "stylclr_id": 60 + sku,
        "styl_id": 70 + sku,
        "subcat_id": 81,
        "cat_id": 91,
    }
    return {"sku_id": sku, "sku_label": label, "dept_id": department, **levels}


def cost(day: int, sku: int, landed_cost: int | None, delivered: int = 9) -> dict:
    key = {"fscldt_id": day, "sku_id": sku}
    return key | {
        "average_unit_landedcost": landed_cost,
        "delivered_at": datetime(2024, 3, delivered),
    }


TABLES = {
    SALES: [
        make_sale(),
        make_sale(),
        make_sale(order_id=2, sku_id=2, pos_site_id=2, fscldt_id=2, dt="2024-03-02")
        | {"sales_units": 2, "sales_dollars": 15, "discount_dollars": 5},
        make_sale(
            order_id=3, fscldt_id=8, dt="soon", original_order_id=1, original_line_id=1
        )
        | {"sales_units": -1, "sales_dollars": -5},
        make_sale(
            order_id=None,
            sku_id=None,
            fscldt_id=9,
            dt=None,
            price_substate_id=7,
            sales_dollars=None,
        ),
    ],
    COSTS: [
        cost(1, 1, 3),
        cost(1, 1, 4),
        cost(1, 1, None, delivered=10),
        cost(2, 1, 6),
        cost(8, 2, 1),
    ],
    "hier_clnd": [
        {"fscldt_id": 1, "fsclwk_id": 11, "date": MARCH[1], **PERIODS},
        {"fscldt_id": 1, "fsclwk_id": 12},
        {
            "fscldt_id": 2,
            "fsclwk_id": 11,
            "date": MARCH[2],
            "ly_fscldt_id": 1,
            **PERIODS,
        },
        {
            "fscldt_id": 8,
            "fsclwk_id": 12,
            "date": MARCH[8],
            "ly_fscldt_id": 1,
            "lly_fscldt_id": 2,
            **PERIODS,
        },
        {"fscldt_id": 9},
    ],
    "hier_prod": [product(1, 5, "b"), product(1, 6, "a"), product(2, 5, None)],
    "hier_possite": [
        {"site_id": site, "subchnl_id": 3, "chnl_id": 4} for site in (1, 2)
    ],
    "hier_rtlloc": [{"str": site, "dstr": 7, "rgn": 8} for site in (1, 2)],
    "hier_pricestate": [
        {"substate_id": "01", "state_id": "FP"},
        {"substate_id": "P", "state_id": "x" * 11},
    ],
}


class ReportCase(NamedTuple):
    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


CASES = {
    "sales_star_table": ReportCase(
        [
            (1, 11, 5, 4),
            (1, 11, 5, 4),
            (2, 11, 5, 4),
            (3, 12, 5, 4),
            (None, None, None, 4),
        ],
        "order_id fsclwk_id dept_id chnl_id",
    ),
    "normalize_product_levels": ReportCase(
        [
            ("sku", 1, "a", 61, 1),
            ("sku", 2, None, 62, 1),
            ("cat", 91, None, 5, 2),
            ("dept", 6, None, None, 1),
        ],
        where="member_id IN (1, 2, 91, 6)",
    ),
    "sales_by_product_level": ReportCase(
        [
            (51, None, 4, 30),
            (51, 1, 3, 15),
            (51, 2, 1, 15),
            (None, None, 1, None),
            (None, None, 1, None),
        ],
        "fsclyr_id sku_id row_count total_sales_dollars",
        "level_name IN ('total', 'sku')",
    ),
    "sales_by_fiscal_period": ReportCase(
        [
            ("week", 11, 1, 2),
            ("week", 12, 1, 1),
            ("week", None, 0, 1),
            ("year", 51, 2, 3),
            ("year", None, 0, 1),
        ],
        "grain period_id order_count row_count",
        "pos_site_id = 1 AND grain IN ('week', 'year')",
    ),
    "sales_cube": ReportCase(
        [(True, None, 2, 5, 30), (False, 5, 2, 4, 30), (False, None, 0, 1, None)],
        "all_departments dept_id sku_count row_count total_sales_dollars",
        "all_quarters AND all_channels",
    ),
    "sales_by_store_region": ReportCase(
        [(31, 1, 7, 8, 15, 1, 0.5), (31, 2, 7, 8, 15, 1, 0.5)]
    ),
    "price_state_mix": ReportCase(
        [
            (11, "FP", 4, 35, 5, 0.125, 1),
            (12, "FP", -1, -5, 0, 0, 1),
            (None, None, 1, 0, 0, None, None),
        ]
    ),
    "top_skus_per_department_week": ReportCase(
        [(11, 5, 1, 1, 20, 2), (11, 5, 2, 2, 15, 2), (12, 5, 1, 1, -5, -1)]
    ),
    "sales_vs_last_year": ReportCase(
        [
            (1, 91, 20, 0, 0, None),
            (2, 91, 15, 20, 0, 0.75),
            (8, 91, -5, 20, 15, -0.25),
            (9, None, 0, 0, 0, None),
        ]
    ),
    "comparable_site_sales": ReportCase([(21, 4, 1, 1, -5, 20, -0.25)]),
    "period_to_date_sales": ReportCase(
        [(1, 1, 20, 20, 20), (1, 8, -5, -5, 15), (2, 2, 15, 15, 15)],
        "sku_id fscldt_id day_dollars wtd_dollars ytd_dollars",
    ),
    "trailing_week_sales": ReportCase(
        [(1, 11, 2, 2, 2), (1, 12, -1, 1, 1), (2, 11, 2, 2, 2)]
    ),
    "sku_abc_classes": ReportCase([(51, 1, 15, 1, 0.5, "A"), (51, 2, 15, 2, 1, "A")]),
    "weekly_gross_margin": ReportCase(
        [
            (11, 91, 2, 1, 20, 15, 8, 12),
            (12, 91, 0, 1, 0, -5, 0, 0),
            (None, None, 0, 1, 0, 0, 0, 0),
        ]
    ),
    "line_cost_as_of": ReportCase(
        [
            (1, MARCH[1], 4, 6),
            (1, MARCH[1], 4, 6),
            (2, None, None, None),
            (3, MARCH[2], 6, 1),
            (None,) * 4,
        ],
        "order_id cost_date unit_cost line_margin",
    ),
    "cost_change_periods": ReportCase(
        [
            (1, MARCH[1], MARCH[2], 4, None, 1),
            (1, MARCH[2], None, 6, 4, 1),
            (2, MARCH[8], None, 1, None, 1),
        ]
    ),
    "returns_matched_to_sales": ReportCase(
        [(3, 1, 1, 1, -5, MARCH[8], "matched", MARCH[1], 1, 7)]
    ),
    "return_rate_by_style": ReportCase([(71, 41, 1, 2, 1, 0.5), (72, 41, 1, 2, 0, 0)]),
    "order_line_lineage": ReportCase([(3, 1, 1, 1, 1, False)]),
    "order_families": ReportCase([(1, 1, 2, 15), (3, 1, 2, 15), (2, 2, 1, 15)]),
    "basket_metrics": ReportCase([(11, 4, 2, 1, 17.5, 17.5)]),
    "calendar_orphans": ReportCase([(9, "no_week")], "fscldt_id problem"),
    "rollup_reconciliation": ReportCase(
        [
            ("counted_repeatedly", 2, 20, 40),
            ("counted_once", 2, 10, 10),
            ("no_week", 1, 0, 0),
        ],
        "outcome row_count staged_dollars weekly_dollars",
    ),
    "fill_policy_impact": ReportCase(
        [
            (policy, *week)
            for policy in ("none", "strings_only", "typed")
            for week in [(11, 2, 0, 35), (12, 1, 0, 15)]
        ]
    ),
    "late_arrivals": ReportCase(
        [(11, MARCH[2], 3, 35, 3, 35, 2), (12, MARCH[8], 1, -5, 0, 0, 0)]
    ),
    "timestamp_audit": ReportCase(
        [
            (1, "later", 2, 3),
            (2, "same_day", 1, 0),
            (1, "invalid", 1, None),
            (1, "missing", 1, None),
        ]
    ),
    "site_feed_gaps": ReportCase([(1, MARCH[2], MARCH[7], 6)]),
    "required_violations": ReportCase(
        [
            ("order_id", "feed"),
            ("dt", "feed"),
            ("sku_id", "weekly_table"),
            ("fsclwk_id", "weekly_table"),
        ],
        "column_name required_by",
        "null_rows > 0",
    ),
    "load_rejects": ReportCase(
        [("hier_pricestate", "P", "state_id", 10, 11, "x" * 11)]
    ),
    "pk_duplicates": ReportCase(
        [
            (SALES, "1|1", 2, 1),
            (COSTS, "1|1", 3, 3),
            ("hier_clnd", "1", 2, 2),
            ("hier_prod", "1", 2, 2),
        ]
    ),
    "dimension_key_audit": ReportCase(
        [
            ("fscldt_id", 1, 2, 2),
            ("sku_id", 1, 2, 3),
            ("sku_id", None, 0, 1),
            ("price_substate_id", 7, 0, 1),
        ],
        "column_name id_value hierarchy_rows fact_rows",
        f"feed = '{SALES}'",
    ),
    "hierarchy_conflicts": ReportCase(
        [
            ("cat_id", 91, 5, 2),
            ("cat_id", 91, 6, 1),
            ("fscldt_id", 1, 11, 1),
            ("fscldt_id", 1, 12, 1),
        ],
        "child_column child_id parent_id row_count",
    ),
    "column_profile": ReportCase(
        [
            (SALES, "order_id", 5, 1, 3, 1, 3, None, 0),
            (SALES, "dt", 5, 1, 3, None, None, 19, None),
        ],
        where="column_name IN ('order_id', 'dt')",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    dataset = DataSet.write(tmp_path_factory.mktemp("by_hand"), **TABLES)
    queries = all_queries()

    def run_report(name: str) -> Counter:
        return bag(
            queries[name](spark, dataset.path).filter(CASES[name].where),
            *CASES[name].columns.split(),
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_report, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == Counter(CASES[name].rows)


def test_outlier_median_averages_middle_values_for_even_week_count(spark, tmp_path):
    sales = [
        make_sale(fscldt_id=dollars, sales_dollars=dollars)
        for dollars in (1, 2, 3, 100)
    ]
    days = [{"fscldt_id": day, "fsclwk_id": day} for day in (1, 2, 3, 100)]
    dataset = DataSet.write(tmp_path, fact_transactions=sales, hier_clnd=days)
    assert bag(weekly_sales_outliers(spark, dataset.path)) == Counter(
        [(1, 100, 100, 2.5, 1, 97.5)]
    )
