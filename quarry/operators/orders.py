"""Order export operators: CSV lines to typed rows, bad-line quarantine, filter, merge.

An export file is a header line naming ten columns in any order, then one order per
line. Lines stay rows throughout: each file's header is parsed once and joined back
by file (one small row per file), every data line is parsed by Spark's CSV parser
with an explicit schema, and columns are picked by the header's order. Nothing is
grouped by file, so a file as large as a third of the input is still spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.csv_fields import (
    CSV_OPTIONS,
    field_count,
    missing_to_null,
    parse_record,
    record_fields,
    to_double,
    to_long,
)
from quarry.functions.predicates import equals, filter_all, greater_than
from quarry.sources.tables import broadcast_if_small

# The ten order columns, in the order results are written.
ORDER_COLUMNS = [
    "OrderID", "CustomerID", "ProductName", "Category", "Price",
    "OrderDate", "Quantity", "City", "PaymentMethod", "OrderStatus",
]
ORDER_SCHEMA = (
    "OrderID BIGINT, CustomerID BIGINT, ProductName STRING, Category STRING, Price DOUBLE, "
    "OrderDate STRING, Quantity BIGINT, City STRING, PaymentMethod STRING, OrderStatus STRING"
)
_LONG = {"OrderID", "CustomerID", "Quantity"}
_DOUBLE = {"Price"}

# CSV options for writing and reading result files: quotes doubled, spaces kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Full microsecond precision; the default pattern keeps milliseconds only.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


# Header rows (one per file) are broadcast to the data lines up to this many files, so a
# file holding a large share of all lines is never shuffled into one task by its name.
MAX_BROADCAST_FILES = 1_000_000


def _with_header(lines: DataFrame, file_col: str) -> DataFrame:
    """Data lines (after line 1) beside their file's header names and field count."""
    width = len(ORDER_COLUMNS)
    headers = (
        lines.where(F.col("line_no") == 1)
        .select(file_col, "line", parse_record(F.col("line"), width).alias("_rec"))
        .select(
            file_col,
            record_fields(F.col("_rec"), width).alias("_names"),
            field_count(F.col("line")).alias("_width"),
        )
    )
    headers = broadcast_if_small(headers, MAX_BROADCAST_FILES)
    return lines.where(F.col("line_no") > 1).join(headers, file_col)


def _reason(line: Column) -> Column:
    return F.when(F.length(line) == 0, F.lit("empty")).when(
        field_count(line) != F.col("_width"), F.lit("field_count")
    )


def _pick(name: str) -> Column:
    """The field under header ``name``, or null when the header lacks it."""
    pos = F.array_position(F.col("_names"), name).cast("int")
    return F.when(pos > 0, F.element_at(F.col("_f"), pos))


def bad_lines(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """(file, line_no, line, reason) for every data line that cannot become an order."""
    classified = _with_header(lines, file_col).withColumn("reason", _reason(F.col("line")))
    return classified.where(F.col("reason").isNotNull()).select(
        file_col, "line_no", "line", "reason"
    )


def written_orders(lines: DataFrame, file_col: str = "file_name", keep=()) -> DataFrame:
    """The order columns of every good data line as text, null where a field is missing.

    A field is missing when empty, spelled as a missing value, or not in the file's header.
    """
    width = len(ORDER_COLUMNS)
    good = _with_header(lines, file_col).where(_reason(F.col("line")).isNull())
    parsed = good.withColumn("_rec", parse_record(F.col("line"), width))
    fields = parsed.withColumn("_f", record_fields(F.col("_rec"), width))
    # Pick, clean and type in separate projections so each step's result is computed
    # once and reused, instead of being inlined into every later expression.
    picked = fields.select(file_col, "line_no", *keep, *[_pick(n).alias(n) for n in ORDER_COLUMNS])
    return picked.select(
        file_col, "line_no", *keep, *[missing_to_null(F.col(n)).alias(n) for n in ORDER_COLUMNS]
    )


def typed(name: str) -> Column:
    """The value of a written order column, null where the text isn't one."""
    if name in _LONG:
        return to_long(F.col(name))
    return to_double(F.col(name)) if name in _DOUBLE else F.col(name)


def typed_orders(lines: DataFrame, file_col: str = "file_name", keep=()) -> DataFrame:
    """Typed order rows for every good data line, keeping file, line_no and ``keep`` columns.

    Integer columns take an optional sign and digits that fit 64 bits; the price takes a
    finite decimal number with an optional exponent; anything else is null. Text stays as
    written.
    """
    written = written_orders(lines, file_col, keep)
    return written.select(file_col, "line_no", *keep, *[typed(name).alias(name) for name in ORDER_COLUMNS])


def month_of(date: str) -> Column:
    """YYYY-MM of a column of dates as text, null unless it is a real date written YYYY-MM-DD."""
    is_date = F.col(date).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.col(date).try_cast("date").isNotNull()
    return F.when(is_date, F.substring(date, 1, 7))


def field_quality(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """(file, column_name, lines, missing, unreadable): lost values per export file and order column.

    ``lines`` counts a file's good lines. A value is unreadable if its text is there but is no
    number in a number column, or has no month in the date column. Files are counted in one
    aggregation with all columns side by side, so no line is repeated for its columns.
    """
    value = lambda name: month_of(name) if name == "OrderDate" else typed(name)
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("missing"),
            F.count_if(F.col(name).isNotNull() & value(name).isNull()).alias("unreadable"),
        )
        for name in ORDER_COLUMNS
    ]
    found = written_orders(lines, file_col).groupBy(file_col).agg(F.count(F.lit(1)).alias("lines"), F.array(*counts).alias("_columns"))
    none = F.array(*(F.struct(F.lit(name).alias("column_name"), F.lit(0).cast("bigint").alias("missing"), F.lit(0).cast("bigint").alias("unreadable")) for name in ORDER_COLUMNS))
    return (
        lines.select(file_col)
        .distinct()
        .join(found, file_col, "left")
        .select(file_col, F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), F.explode(F.coalesce("_columns", none)).alias("_column"))
        .select(file_col, "_column.column_name", "lines", "_column.missing", "_column.unreadable")
    )


def electronics_paypal_over_300(orders: DataFrame, min_price: float = 300.0) -> DataFrame:
    """Category 'Electronics', Price above 300 and PaymentMethod 'PayPal', exactly.

    Comparisons are case- and space-sensitive; a null in any of the three fails. These
    are plain column predicates, so they reach a Parquet or CSV scan as pushed filters.
    """
    return filter_all(
        orders,
        equals("Category", "Electronics"),
        greater_than("Price", min_price),
        equals("PaymentMethod", "PayPal"),
    )


def write_orders_csv(orders: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, replacing earlier output; quotes and spaces survive."""
    orders.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_orders_csv(spark, path: str, schema: str = ORDER_SCHEMA) -> DataFrame:
    """Read CSV result files with a header and an explicit schema."""
    opts = dict(CSV_WRITE_OPTIONS)
    opts.update({k: v for k, v in CSV_OPTIONS.items() if k != "mode"})
    return spark.read.schema(schema).options(**opts).csv(path)


def newest_per_order(orders: DataFrame) -> DataFrame:
    """One row per OrderID: the latest export, then the largest line number within it."""
    cols = [c for c in orders.columns if c != "OrderID"]
    best = orders.where(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(
        F.max(F.struct("exported_at", "line_no", *[c for c in cols if c not in ("exported_at", "line_no")])).alias("_w")
    )
    return best.select("OrderID", "_w.*")


def retention(orders: DataFrame) -> DataFrame:
    """(first_month, month, customers, orders, share): who orders again, by the month of the first order.

    ``orders`` has (CustomerID, month), each order once; rows with a null in either are left
    out. Orders are counted by customer and month first, so a customer with a large share of
    them has one row for each month from then on.
    """
    active = orders.dropna(subset=["CustomerID", "month"]).groupBy("CustomerID", "month").agg(F.count(F.lit(1)).alias("orders"))
    first = F.min("month").over(Window.partitionBy("CustomerID")).alias("first_month")
    cohorts = active.select(first, "month", "orders").groupBy("first_month", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders")
    )
    size = F.max(F.when(F.col("month") == F.col("first_month"), F.col("customers"))).over(Window.partitionBy("first_month"))
    return cohorts.select("first_month", "month", "customers", "orders", (F.col("customers") / size).alias("share"))


def bought_together(orders: DataFrame) -> DataFrame:
    """(product_a, product_b, customers_a, customers_b, customers_both, lift) of products with a common customer.

    ``orders`` has (CustomerID, ProductName); rows with a null in either are left out. Repeated
    purchases count once. Each customer's pairs are counted in the task that joins them, so
    what is shuffled are counts of pairs. Above a ``lift`` of 1, more customers bought both than
    if the purchases had nothing to do with each other.
    """
    bought = orders.select("CustomerID", F.col("ProductName").alias("product")).dropna().distinct().checkpoint()
    buyers = broadcast_if_small(bought.groupBy("product").agg(F.count(F.lit(1)).alias("customers")))
    everyone = bought.agg(F.count_distinct("CustomerID").alias("everyone"))
    one, other = (bought.withColumnRenamed("product", f"product_{side}") for side in "ab")
    pairs = (
        one.join(other.hint("shuffle_hash"), "CustomerID")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("customers_both"))
    )
    for side in "ab":
        pairs = pairs.join(buyers.select(F.col("product").alias(f"product_{side}"), F.col("customers").alias(f"customers_{side}")), f"product_{side}")
    by_chance = F.col("customers_a").cast("double") * F.col("customers_b")
    return pairs.crossJoin(F.broadcast(everyone)).select(
        "product_a", "product_b", "customers_a", "customers_b", "customers_both",
        (F.col("customers_both").cast("double") * F.col("everyone") / by_chance).alias("lift"),
    )
