"""Order export jobs: typed load with quarantine, bad lines, CSV filter, round trip, merge.

``order_lines`` holds export files line by line (file_name, exported_at, line_no,
line). Jobs that start from files on storage read them with
:func:`quarry.sources.lines.read_numbered_lines`, which yields the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import orders as O
from quarry.session import work_path
from quarry.sources.lines import read_numbered_lines
from quarry.sources.tables import ensure_table, load, replace_table

TYPED_SCHEMA = f"file_name STRING, line_no BIGINT, exported_at TIMESTAMP_NTZ, {O.ORDER_SCHEMA}"
QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, reason STRING"
MERGED_SCHEMA = f"{O.ORDER_SCHEMA}, exported_at TIMESTAMP_NTZ, file_name STRING, line_no BIGINT"


def typed_rows(lines: DataFrame) -> DataFrame:
    """Typed order rows of export lines, with file_name, line_no and exported_at."""
    return O.typed_orders(lines, "file_name", keep=["exported_at"])


def load_orders(spark: SparkSession, lines: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Parse export lines into a typed table and set bad lines aside in a quarantine table."""
    replace_table(typed_rows(lines), typed_path, ["file_name", "line_no"])
    replace_table(O.bad_lines(lines), quarantine_path, ["file_name", "line_no"])
    return spark.read.parquet(typed_path)


def orders_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line parsed into a typed order row; bad lines go to quarantine."""
    base = work_path(spark, "orders")
    return load_orders(
        spark, load(spark, data_dir, "order_lines"), f"{base}/typed", f"{base}/quarantine"
    )


def order_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that cannot become an order row, with the reason."""
    return O.bad_lines(load(spark, data_dir, "order_lines"))


def order_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows written as CSV with a header, then read back with the same schema."""
    rows = typed_rows(load(spark, data_dir, "order_lines"))
    path = work_path(spark, "orders-csv")
    O.write_orders_csv(rows, path)
    return O.read_orders_csv(spark, path, TYPED_SCHEMA)


def filter_order_exports(spark: SparkSession, in_path: str, out_path: str) -> DataFrame:
    """Read every export CSV file under ``in_path``, keep Electronics/PayPal/above-300
    orders and write them as CSV with a header to ``out_path``, replacing earlier output.

    Files are read as numbered lines, so each file's own header order applies and bad
    lines are set aside, as in the typed load. The typed rows are first stored as a
    Parquet table under the checkpoint folder; the filter then runs on that table,
    where its predicates are pushed into the scan. Returns the written result read back.
    """
    lines = read_numbered_lines(spark, in_path, first_line=1, recursive=True)
    typed_path = work_path(spark, "order-exports-typed")
    O.typed_orders(lines, "file_path").write.mode("errorifexists").parquet(typed_path)
    typed = spark.read.parquet(typed_path)
    kept = O.electronics_paypal_over_300(typed).select(*O.ORDER_COLUMNS)
    O.write_orders_csv(kept, out_path)
    return O.read_orders_csv(spark, out_path)


def merge_orders(spark: SparkSession, typed: DataFrame, table_path: str) -> DataFrame:
    """Upsert typed orders into a table keyed by OrderID; the newest export wins.

    Stored and incoming rows compete on (exported_at, line_no), so merging files one
    at a time, all at once, or again gives the same table.
    """
    ensure_table(spark, table_path, MERGED_SCHEMA)
    old = spark.read.parquet(table_path)
    incoming = typed.where(F.col("OrderID").isNotNull()).select(*old.columns)
    winners = O.newest_per_order(old.unionByName(incoming)).select(*old.columns)
    replace_table(winners, table_path, ["OrderID"])
    return spark.read.parquet(table_path)


def orders_merge_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported orders merged into a table keyed by OrderID, newest export winning."""
    typed = typed_rows(load(spark, data_dir, "order_lines"))
    table = merge_orders(spark, typed, work_path(spark, "orders-by-id"))
    return table.select(*O.ORDER_COLUMNS, "exported_at")


def order_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue by month, category and status, each order as last exported.

    ``month`` is null unless OrderDate is a real date written YYYY-MM-DD. Units count where
    the quantity is known, revenue where the price is known too.
    """
    typed = typed_rows(load(spark, data_dir, "order_lines"))
    return (
        O.newest_per_order(typed)
        .withColumn("month", O.month_of("OrderDate"))
        .groupBy("month", "Category", "OrderStatus")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("Quantity").alias("units"),
            F.sum(F.col("Price") * F.col("Quantity")).alias("revenue"),
        )
    )


def order_export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file and column, how many values are missing or unreadable, to correct the exporter."""
    return O.field_quality(load(spark, data_dir, "order_lines"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers order again in later months, by the month of their first order."""
    orders = O.newest_per_order(typed_rows(load(spark, data_dir, "order_lines")))
    return O.retention(orders.select("CustomerID", O.month_of("OrderDate").alias("month")))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products the same customers buy, and how much more often than by chance."""
    return O.bought_together(O.newest_per_order(typed_rows(load(spark, data_dir, "order_lines"))))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per OrderID, its statuses in export order, to audit how orders move between exports.

    One row per OrderID: the statuses of its rows ordered by (exported_at, file_name,
    line_no), how many export rows it has, its distinct statuses, and its first and
    last export times. A group holds one order's exports only.
    """
    typed = typed_rows(load(spark, data_dir, "order_lines")).where(F.col("OrderID").isNotNull())
    grouped = typed.groupBy("OrderID").agg(
        F.sort_array(F.collect_list(F.struct("exported_at", "file_name", "line_no", "OrderStatus"))).alias("_h"),
        F.count(F.lit(1)).cast("bigint").alias("exports"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )
    return grouped.select(
        "OrderID",
        F.col("_h.OrderStatus").alias("statuses"),
        "exports",
        F.size(F.array_distinct(F.array_compact(F.col("_h.OrderStatus")))).cast("bigint").alias("distinct_statuses"),
        "first_exported_at",
        "last_exported_at",
    )


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return. Fields are cut
# with a quote-aware pattern and unquoted; each file's header gives column positions.

_ORDERS_SQL = r"""
split_lines AS (
  SELECT file_name, exported_at, line_no, line,
         regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM order_lines),
fielded AS (
  SELECT *, list_transform(raw, lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                                          THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM split_lines),
headers AS (SELECT file_name, fields AS names, len(raw) AS width FROM fielded WHERE line_no = 1),
classified AS (
  SELECT f.*, h.names,
         CASE WHEN length(f.line) = 0 THEN 'empty'
              WHEN len(f.raw) <> h.width THEN 'field_count' END AS reason
  FROM fielded f JOIN headers h USING (file_name) WHERE f.line_no > 1),
picked AS (
  SELECT file_name, line_no, exported_at,
    list_transform(['OrderID', 'CustomerID', 'ProductName', 'Category', 'Price', 'OrderDate',
                    'Quantity', 'City', 'PaymentMethod', 'OrderStatus'],
      lambda c: CASE WHEN list_position(names, c) IS NULL THEN NULL
                     WHEN fields[list_position(names, c)] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan',
                       '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A',
                       '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL
                     ELSE fields[list_position(names, c)] END) AS v
  FROM classified WHERE reason IS NULL),
typed AS (
  SELECT file_name, line_no, exported_at,
    CASE WHEN regexp_full_match(v[1], '[+-]?[0-9]+') THEN try_cast(v[1] AS BIGINT) END AS OrderID,
    CASE WHEN regexp_full_match(v[2], '[+-]?[0-9]+') THEN try_cast(v[2] AS BIGINT) END AS CustomerID,
    v[3] AS ProductName, v[4] AS Category,
    CASE WHEN regexp_full_match(v[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(v[5] AS DOUBLE)) THEN try_cast(v[5] AS DOUBLE) END AS Price,
    v[6] AS OrderDate,
    CASE WHEN regexp_full_match(v[7], '[+-]?[0-9]+') THEN try_cast(v[7] AS BIGINT) END AS Quantity,
    v[8] AS City, v[9] AS PaymentMethod, v[10] AS OrderStatus
  FROM picked)
"""

ORDERS_TYPED_LOAD_SQL = f"WITH {_ORDERS_SQL} SELECT * FROM typed"

ORDER_BAD_LINES_SQL = f"""WITH {_ORDERS_SQL}
SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL"""

ORDER_CSV_ROUNDTRIP_SQL = f"""WITH {_ORDERS_SQL}
SELECT file_name, line_no, exported_at, OrderID, CustomerID, nullif(ProductName, '') AS ProductName,
       nullif(Category, '') AS Category, Price, nullif(OrderDate, '') AS OrderDate, Quantity,
       nullif(City, '') AS City, nullif(PaymentMethod, '') AS PaymentMethod,
       nullif(OrderStatus, '') AS OrderStatus
FROM typed"""

ORDER_FILTER_CSV_SQL = f"""WITH {_ORDERS_SQL}
SELECT OrderID, CustomerID, ProductName, Category, Price, OrderDate, Quantity, City,
       PaymentMethod, OrderStatus
FROM typed WHERE Category = 'Electronics' AND Price > 300 AND PaymentMethod = 'PayPal'"""

ORDERS_MERGE_BY_ID_SQL = f"""WITH {_ORDERS_SQL}
SELECT OrderID, CustomerID, ProductName, Category, Price, OrderDate, Quantity, City,
       PaymentMethod, OrderStatus, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY exported_at DESC, line_no DESC) AS r
      FROM typed WHERE OrderID IS NOT NULL) WHERE r = 1"""

ORDER_STATUS_HISTORY_SQL = f"""WITH {_ORDERS_SQL}
SELECT OrderID, list(OrderStatus ORDER BY exported_at, file_name, line_no) AS statuses,
       count(*)::BIGINT AS exports, count(DISTINCT OrderStatus)::BIGINT AS distinct_statuses,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM typed WHERE OrderID IS NOT NULL GROUP BY OrderID"""

# Orders as last exported, with the month of those that have a real date.
_MERGED_SQL = f"""{_ORDERS_SQL},
merged AS (
  SELECT *, CASE WHEN regexp_full_match(OrderDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(OrderDate AS DATE) IS NOT NULL
                 THEN OrderDate[1:7] END AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY exported_at DESC, line_no DESC) AS r
        FROM typed WHERE OrderID IS NOT NULL) WHERE r = 1)
"""

ORDER_EXPORT_QUALITY_SQL = f"""WITH {_ORDERS_SQL},
columns AS (
  SELECT unnest(['OrderID', 'CustomerID', 'ProductName', 'Category', 'Price', 'OrderDate',
                 'Quantity', 'City', 'PaymentMethod', 'OrderStatus']) AS column_name, unnest(range(1, 11)) AS i),
fields AS (
  SELECT p.file_name, c.column_name, p.v[c.i] AS written,
         CASE c.column_name WHEN 'OrderID' THEN t.OrderID IS NULL WHEN 'CustomerID' THEN t.CustomerID IS NULL
              WHEN 'Quantity' THEN t.Quantity IS NULL WHEN 'Price' THEN t.Price IS NULL
              WHEN 'OrderDate' THEN NOT regexp_full_match(t.OrderDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                    OR try_cast(t.OrderDate AS DATE) IS NULL
              ELSE false END AS unusable
  FROM picked p JOIN typed t USING (file_name, line_no), columns c)
SELECT n.file_name, c.column_name, count(f.file_name)::BIGINT AS lines,
       count(*) FILTER (WHERE f.file_name IS NOT NULL AND f.written IS NULL)::BIGINT AS missing,
       count(*) FILTER (WHERE f.written IS NOT NULL AND f.unusable)::BIGINT AS unreadable
FROM (SELECT DISTINCT file_name FROM order_lines) n CROSS JOIN columns c
LEFT JOIN fields f ON f.file_name = n.file_name AND f.column_name = c.column_name
GROUP BY ALL"""

CUSTOMER_RETENTION_SQL = f"""WITH {_MERGED_SQL},
dated AS (
  SELECT CustomerID, month, min(month) OVER (PARTITION BY CustomerID) AS first_month
  FROM merged WHERE CustomerID IS NOT NULL AND month IS NOT NULL)
SELECT d.first_month, d.month, count(DISTINCT d.CustomerID)::BIGINT AS customers, count(*)::BIGINT AS orders,
       count(DISTINCT d.CustomerID) / any_value(s.size) AS share
FROM dated d JOIN (SELECT first_month, count(DISTINCT CustomerID) AS size FROM dated GROUP BY ALL) s USING (first_month)
GROUP BY d.first_month, d.month"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {_MERGED_SQL},
bought AS (
  SELECT DISTINCT CustomerID, ProductName AS product FROM merged
  WHERE CustomerID IS NOT NULL AND ProductName IS NOT NULL),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY ALL)
SELECT a.product AS product_a, b.product AS product_b, any_value(x.n)::BIGINT AS customers_a,
       any_value(y.n)::BIGINT AS customers_b, count(*)::BIGINT AS customers_both,
       count(*)::DOUBLE * (SELECT count(DISTINCT CustomerID) FROM bought) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.CustomerID = b.CustomerID AND a.product < b.product
JOIN buyers x ON x.product = a.product JOIN buyers y ON y.product = b.product GROUP BY a.product, b.product"""
