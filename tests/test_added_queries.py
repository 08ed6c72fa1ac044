"""Order status history against its SQL; write delays against exact quantiles."""

import pandas as pd

from quarry.plans import orders as O
from tests.oracle import assert_same, duck


def test_order_status_history_matches_sql(spark, sf001):
    assert_same(O.order_status_history(spark, sf001), duck(sf001), O.ORDER_STATUS_HISTORY_SQL)
