"""Definitions of the ten source feeds, from which all read schemas, table DDL, keys and length limits derive."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. Required columns are never filled with defaults, so missing values remain null."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False

    @property
    def storage_type(self) -> str:
        """The type used in table DDL, including the length limit for strings."""
        return f"varchar({self.max_length})" if self.max_length else self.type


@dataclass(frozen=True)
class Feed:
    """A source feed: its columns in file order and its primary key, which the source does not enforce."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def file_name(self) -> str:
        """The file name that the source system uses for this feed."""
        return self.name.replace("_", ".") + ".dlm.gz"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def required_columns(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.required or field.name in self.key
        ]

    @property
    def limited_fields(self) -> list[Field]:
        return [field for field in self.fields if field.max_length]

    @property
    def text_limits(self) -> dict[str, int]:
        return {field.name: field.max_length for field in self.limited_fields}


# Schemas agreed with the source system: keys, and columns in file order with their types and length limits.

# Order lines. dt is the point-of-sale timestamp, fscldt_id is the fiscal posting day, and the original_* IDs
# reference the line being returned, replaced or adjusted. Returns have negative amounts.
TRANSACTIONS = Feed(
    "fact_transactions",
    key=("order_id", "line_id"),
    fields=(
        Field("order_id", "bigint"),
        Field("line_id", "bigint"),
        Field("type", "string", max_length=50),
        Field("dt", "timestamp_ntz", required=True),
        Field("pos_site_id", "bigint"),
        Field("sku_id", "bigint"),
        Field("fscldt_id", "bigint"),
        Field("price_substate_id", "bigint"),
        Field("sales_units", "decimal(10,2)"),
        Field("sales_dollars", "decimal(10,2)"),
        Field("discount_dollars", "decimal(10,2)"),
        Field("original_order_id", "bigint"),
        Field("original_line_id", "bigint"),
    ),
)

# Unit costs per fiscal day and SKU: standard (excluding freight) and landed (including freight).
COSTS = Feed(
    "fact_averagecosts",
    key=("fscldt_id", "sku_id"),
    fields=(
        Field("fscldt_id", "bigint"),
        Field("sku_id", "bigint"),
        Field("average_unit_standardcost", "decimal(10,4)"),
        Field("average_unit_landedcost", "decimal(10,4)"),
    ),
)

# Fiscal calendar: each day's week, month, quarter, year and season; the comparable days one and two years earlier;
# the day of week, month, quarter and year; and the week, month and quarter of year.
CALENDAR = Feed(
    "hier_clnd",
    key=("fscldt_id",),
    fields=(
        Field("fscldt_id", "bigint"),
        Field("fscldt_label", "string", max_length=50),
        Field("fsclwk_id", "bigint"),
        Field("fsclwk_label", "string", max_length=50),
        Field("fsclmth_id", "bigint"),
        Field("fsclmth_label", "string", max_length=50),
        Field("fsclqrtr_id", "bigint"),
        Field("fsclqrtr_label", "string", max_length=50),
        Field("fsclyr_id", "bigint"),
        Field("fsclyr_label", "string", max_length=50),
        Field("ssn_id", "bigint"),
        Field("ssn_label", "string", max_length=50),
        Field("ly_fscldt_id", "bigint"),
        Field("lly_fscldt_id", "bigint"),
        Field("fscldow", "int"),
        Field("fscldom", "int"),
        Field("fscldoq", "int"),
        Field("fscldoy", "int"),
        Field("fsclwoy", "int"),
        Field("fsclmoy", "int"),
        Field("fsclqoy", "int"),
        Field("date", "date"),
    ),
)

# Product hierarchy: SKU, style-colour, style, subcategory, category and department. The flags mark services,
# assemblies and not-for-sale items.
PRODUCTS = Feed(
    "hier_prod",
    key=("sku_id",),
    fields=(
        Field("sku_id", "bigint"),
        Field("sku_label", "string", max_length=255),
        Field("stylclr_id", "bigint"),
        Field("stylclr_label", "string", max_length=255),
        Field("styl_id", "bigint"),
        Field("styl_label", "string", max_length=255),
        Field("subcat_id", "bigint"),
        Field("subcat_label", "string", max_length=255),
        Field("cat_id", "bigint"),
        Field("cat_label", "string", max_length=255),
        Field("dept_id", "bigint"),
        Field("dept_label", "string", max_length=255),
        Field("issvc", "boolean"),
        Field("isasmbly", "boolean"),
        Field("isnfs", "boolean"),
    ),
)

# Point-of-sale site, subchannel and channel.
SITES = Feed(
    "hier_possite",
    key=("site_id",),
    fields=(
        Field("site_id", "bigint"),
        Field("site_label", "string", max_length=255),
        Field("subchnl_id", "bigint"),
        Field("subchnl_label", "string", max_length=255),
        Field("chnl_id", "bigint"),
        Field("chnl_label", "string", max_length=255),
    ),
)

# Retail store sites, with their district and region.
STORES = Feed(
    "hier_rtlloc",
    key=("str",),
    fields=(
        Field("str", "bigint"),
        Field("str_label", "string", max_length=255),
        Field("dstr", "bigint"),
        Field("dstr_label", "string", max_length=255),
        Field("rgn", "bigint"),
        Field("rgn_label", "string", max_length=255),
    ),
)

# Price substate and state, such as full price or markdown.
PRICE_STATES = Feed(
    "hier_pricestate",
    key=("substate_id",),
    fields=(
        Field("substate_id", "string", max_length=10),
        Field("substate_label", "string", max_length=50),
        Field("state_id", "string", max_length=10, required=True),
        Field("state_label", "string", max_length=50),
    ),
)

# Stock location and its type.
STOCK_LOCATIONS = Feed(
    "hier_invloc",
    key=("loc",),
    fields=(
        Field("loc", "bigint"),
        Field("loc_label", "string", max_length=255),
        Field("loctype", "bigint"),
        Field("loctype_label", "string", max_length=255),
    ),
)

# Stock status code, bucket and ownership.
STOCK_STATES = Feed(
    "hier_invstatus",
    key=("code_id",),
    fields=(
        Field("code_id", "string", max_length=20),
        Field("code_label", "string", max_length=100),
        Field("bckt_id", "string", max_length=20),
        Field("bckt_label", "string", max_length=100),
        Field("ownrshp_id", "string", max_length=20),
        Field("ownrshp_label", "string", max_length=100),
    ),
)

# Holiday IDs and names.
HOLIDAYS = Feed(
    "hier_hldy",
    key=("hldy_id",),
    fields=(
        Field("hldy_id", "string", max_length=50),
        Field("hldy_label", "string", max_length=100),
    ),
)

FACTS = (TRANSACTIONS, COSTS)
HIERARCHIES = (
    CALENDAR,
    PRODUCTS,
    SITES,
    STORES,
    PRICE_STATES,
    STOCK_LOCATIONS,
    STOCK_STATES,
    HOLIDAYS,
)
ALL_FEEDS = FACTS + HIERARCHIES

# The levels of the product hierarchy, lowest first. Each has the columns <level>_id and <level>_label.
PRODUCT_LEVELS = ("sku", "stylclr", "styl", "subcat", "cat", "dept")
