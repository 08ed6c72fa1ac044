"""Order export lines: header order, missing values, strict numbers, filter, CSV round trip."""

import datetime as dt

from quarry.operators import orders as O

HEADER = "OrderID,CustomerID,ProductName,Category,Price,OrderDate,Quantity,City,PaymentMethod,OrderStatus"
SHUFFLED = "City,OrderID,Price,Category,PaymentMethod,CustomerID,Quantity,OrderStatus,ProductName,OrderDate"


def lines_df(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, dt.datetime(2026, 3, 1), i, line))
    return spark.createDataFrame(rows, "file_name string, exported_at timestamp_ntz, line_no bigint, line string")


def test_boundary_rows_and_filter(spark):
    # Made-up export lines for the test, some deliberately malformed.
    data = [
        "1,10,P,Electronics,300.01,2026-01-01,1,X,PayPal,Shipped",
        "1,10,P,Electronics,300.01,2026-01-01,1,X,PayPal,Shipped",
        "2,10,P,Electronics,300,2026-01-01,1,X,PayPal,Shipped",
        "3,10,P,electronics,400,2026-01-01,1,X,PayPal,Shipped",
        "4,10,P,Electronics,400,2026-01-01,1,X,Cash,Shipped",
        "5,10,P,Electronics,,2026-01-01,1,X,PayPal,Shipped",
        "6,10,P,Electronics,NA,2026-01-01,1,X,PayPal,Shipped",
        "7,10,P,Electronics,NaN,2026-01-01,1,X,PayPal,Shipped",
        '8,10,P," Electronics",400,2026-01-01,1,X,PayPal,Shipped',
        '9,10,P,Electronics,1e3,2026-01-01,1,X,"PayPal ",Shipped',
        "10,10,P,Electronics,1e3,2026-01-01,1,X,PayPal,Shipped",
        "11,10,P,Electronics,$412.50,2026-01-01,1,X,PayPal,Shipped",
    ]
    typed = O.typed_orders(lines_df(spark, {"f.csv": [HEADER] + data}))
    kept = sorted(r.OrderID for r in O.electronics_paypal_over_300(typed).collect())
    assert kept == [1, 1, 10]


def test_header_order_missing_values_and_bad_lines(spark):
    # Made-up export files for the test, with deliberately broken lines.
    files = {
        "a.csv": [
            HEADER,
            '7,-3,"Name, with ""quotes""",Books,12.5,2026/03/04,3.0,"  City  ",Cash,N/A',
            "",
            "1,2,3",
            "8,99999999999999999999,P,Toys,+.5,d,+4,C,PayPal,-",
        ],
        "b.csv": [SHUFFLED, "Lake Town,42,350.0,Electronics,PayPal,5,2,Pending,Prod,2026-02-02", "a,b,c,d,e,f,g,h,i,j,k"],
    }
    lines = lines_df(spark, files)
    rows = {(r.file_name, r.line_no): r for r in O.typed_orders(lines, keep=["exported_at"]).collect()}
    a2 = rows[("a.csv", 2)]
    assert (a2.OrderID, a2.CustomerID, a2.ProductName, a2.Price) == (7, -3, 'Name, with "quotes"', 12.5)
    assert (a2.OrderDate, a2.Quantity, a2.City, a2.OrderStatus) == ("2026/03/04", None, "  City  ", None)
    a5 = rows[("a.csv", 5)]
    assert (a5.CustomerID, a5.Price, a5.Quantity, a5.OrderStatus) == (None, 0.5, 4, "-")
    b2 = rows[("b.csv", 2)]
    assert (b2.OrderID, b2.CustomerID, b2.City, b2.Price, b2.PaymentMethod) == (42, 5, "Lake Town", 350.0, "PayPal")
    bad = {(r.file_name, r.line_no): r.reason for r in O.bad_lines(lines).collect()}
    assert bad == {("a.csv", 3): "empty", ("a.csv", 4): "field_count", ("b.csv", 3): "field_count"}


def test_csv_round_trip_keeps_values(spark, scratch_dir):
    rows = [
        (1, 2, 'comma, and "quote"', "  outer spaces  ", 12345678.5, "2026-01-01", 3, "Zürich", None, ""),
        (None, None, "x" * 500, "é", None, None, None, None, "PayPal", "Shipped"),
    ]
    df = spark.createDataFrame(rows, O.ORDER_SCHEMA)
    path = f"{scratch_dir}/roundtrip"
    O.write_orders_csv(df, path)
    back = sorted(O.read_orders_csv(spark, path).collect(), key=lambda r: r.ProductName)
    want = sorted(
        [tuple(None if v == "" else v for v in r) for r in rows], key=lambda r: r[2]
    )
    assert [tuple(r) for r in back] == want


def test_empty_result_still_has_header(spark, scratch_dir):
    path = f"{scratch_dir}/empty-orders"
    O.write_orders_csv(spark.createDataFrame([], O.ORDER_SCHEMA), path)
    text = spark.read.text(path).collect()
    assert [r.value for r in text] == [",".join(O.ORDER_COLUMNS)]


def test_newest_export_wins(spark):
    rows = [
        ("f1", dt.datetime(2026, 3, 1), 2, 1, "Pending"),
        ("f1", dt.datetime(2026, 3, 1), 5, 1, "Shipped"),
        ("f2", dt.datetime(2026, 3, 9), 2, 1, "Delivered"),
        ("f0", dt.datetime(2026, 2, 1), 9, 2, "Pending"),
        ("f0", dt.datetime(2026, 2, 1), 3, None, "Lost"),
    ]
    df = spark.createDataFrame(rows, "file_name string, exported_at timestamp_ntz, line_no bigint, OrderID bigint, OrderStatus string")
    got = {r.OrderID: r.OrderStatus for r in O.newest_per_order(df).collect()}
    assert got == {1: "Delivered", 2: "Pending"}


def test_merge_by_order_id_is_order_free_and_idempotent(spark, scratch_dir):
    from quarry.plans import orders as P

    # Made-up exports of the same orders with changing statuses.
    files = {
        "e1.csv": [HEADER, "1,10,P,Toys,5,d,1,C,Cash,Pending", "2,10,P,Toys,5,d,1,C,Cash,Pending"],
        "e2.csv": [SHUFFLED, "C,1,5,Toys,Cash,10,1,Shipped,P,d", "C,3,5,Toys,Cash,10,1,Pending,P,d"],
        "e3.csv": [HEADER, "1,10,P,Toys,5,d,1,C,Cash,Delivered", "1,10,P,Toys,5,d,1,C,Cash,Returned"],
    }
    rows = []
    for day, (name, lines) in enumerate(files.items(), start=1):
        for i, line in enumerate(lines, start=1):
            rows.append((name, dt.datetime(2026, 3, day), i, line))
    lines = spark.createDataFrame(rows, "file_name string, exported_at timestamp_ntz, line_no bigint, line string")
    typed = P.typed_rows(lines)
    at_once = P.merge_orders(spark, typed, f"{scratch_dir}/merge-orders-all")
    path = f"{scratch_dir}/merge-orders-each"
    for name in ["e1.csv", "e2.csv", "e3.csv", "e1.csv"]:
        P.merge_orders(spark, typed.where(typed.file_name == name), path)
    one_by_one = spark.read.parquet(path)
    cols = ["OrderID", "OrderStatus", "exported_at"]
    a = sorted(tuple(r) for r in at_once.select(*cols).collect())
    b = sorted(tuple(r) for r in one_by_one.select(*cols).collect())
    assert a == b
    assert {r[0]: r[1] for r in a} == {1: "Returned", 2: "Pending", 3: "Pending"}


def test_long_fields_quotes_inside_fields_and_carriage_returns(spark, scratch_dir):
    # Made-up export lines for the test.
    long = "x, " * 40_000 + '""' * 5_000
    data = [
        f'1,10,"{long}",Electronics,400,2026-01-01,1,X,PayPal,Shipped',
        '2,10,5" disc,Elec"tronics,400,2026-01-01,1,X,PayPal,Shipped',
        "3,77\r,P,Electronics,400,2026-01-01,1,X,PayPal,Shipped",
        '4,10,"one\rtwo",Electronics,400,2026-01-01,1,X,PayPal,Shipped',
    ]
    lines = lines_df(spark, {"f.csv": [HEADER, *data]})
    assert O.bad_lines(lines).count() == 0
    typed = O.typed_orders(lines)
    rows = {r.OrderID: r for r in typed.collect()}
    assert rows[1].ProductName == "x, " * 40_000 + '"' * 5_000
    assert (rows[2].ProductName, rows[2].Category) == ('5" disc', 'Elec"tronics')
    assert rows[3].CustomerID is None
    assert rows[4].ProductName == "one\rtwo"
    path = f"{scratch_dir}/carriage-returns"
    O.write_orders_csv(typed.select(*O.ORDER_COLUMNS), path)
    back = {r.OrderID: r.ProductName for r in O.read_orders_csv(spark, path).collect()}
    assert back == {i: r.ProductName for i, r in rows.items()}
