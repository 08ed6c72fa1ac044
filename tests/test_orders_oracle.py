"""Order export jobs against their reference SQL, on a regular and an odd data folder."""

import pytest

from quarry.plans import orders as O
from tests.oracle import assert_same, duck

CASES = [
    (O.orders_typed_load, O.ORDERS_TYPED_LOAD_SQL),
    (O.order_export_quality, O.ORDER_EXPORT_QUALITY_SQL),
    (O.customer_retention, O.CUSTOMER_RETENTION_SQL),
    (O.products_bought_together, O.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (O.order_bad_lines, O.ORDER_BAD_LINES_SQL),
    (O.order_csv_roundtrip, O.ORDER_CSV_ROUNDTRIP_SQL),
    (O.orders_merge_by_id, O.ORDERS_MERGE_BY_ID_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
