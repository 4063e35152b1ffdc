"""Tests that retrying partially completed tasks, as after executor loss, does not change results."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, bag
from tillroll.feeds import CALENDAR, TRANSACTIONS
from tillroll.jobs import weekly
from tillroll.jobs.staging import Staging
from tillroll.operators.cleaning import clean
from tillroll.plans.ingest_sql import FILL_BY_TYPE
from tillroll.plans.inputs import RUN_TIME
from tillroll.plans.weekly_sql import WEEKLY_SALES_INITIAL
from tillroll.session import unique_name
from tillroll.sources.tables import read_table


@pytest.fixture
def unreliable(spark, awkward) -> DataFrame:
    """Return transactions from a source that fails each task's first attempt after yielding all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    df = (
        read_table(spark, awkward.path, TRANSACTIONS)
        .drop("delivered_at")
        .repartition(3, "order_id")
    )
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_each_row_is_staged_or_logged_exactly_once(
    spark, awkward, unreliable, tmp_path
):
    staging = Staging(spark, str(tmp_path), unique_name("staging"), [TRANSACTIONS])
    staging.load(TRANSACTIONS, clean(unreliable, TRANSACTIONS), batch=1)
    assert bag(staging.read(TRANSACTIONS)) == Counter(
        awkward.rows(f"FROM ({FILL_BY_TYPE}) WHERE length(type) <= 50")
    )
    staging.check_counts(
        {TRANSACTIONS.name: awkward.table(FILL_BY_TYPE).num_rows}, batch=1
    )


def test_salted_refresh_counts_each_row_exactly_once(
    spark, awkward, unreliable, as_if_large, tmp_path
):
    table = weekly.open_weekly_table(spark, str(tmp_path))
    calendar = read_table(spark, awkward.path, CALENDAR)
    assert_same_rows(
        weekly.refresh(table, unreliable, calendar, RUN_TIME).read(),
        awkward.table(WEEKLY_SALES_INITIAL),
    )
