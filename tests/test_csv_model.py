"""CSV field counting and parsing against Python's csv module, on generated lines."""

import csv
import datetime as dt
import io
import random

from quarry.operators import orders as O

HEADER = ",".join(O.ORDER_COLUMNS)


def quote(field, rng):
    needs = any(c in field for c in ',"') or field != field.strip() or rng.random() < 0.1
    return '"' + field.replace('"', '""') + '"' if needs else field


def test_fields_match_python_csv(spark):
    rng = random.Random(41)
    # Made-up export lines for the test, some with the wrong number of fields.
    pieces = ["x", "a,b", 'say "hi"', "  spaced  ", "", "NA", "Électronique", "1e3", "-7", "p" * 300]
    lines = []
    for _ in range(300):
        width = rng.choice([10, 10, 10, 9, 11])
        lines.append(",".join(quote(rng.choice(pieces), rng) for _ in range(width)))
    rows = [("f.csv", dt.datetime(2026, 3, 1), 1, HEADER)] + [
        ("f.csv", dt.datetime(2026, 3, 1), i + 2, line) for i, line in enumerate(lines)
    ]
    df = spark.createDataFrame(rows, "file_name string, exported_at timestamp_ntz, line_no bigint, line string")
    bad = {r.line_no for r in O.bad_lines(df).collect()}
    typed = {r.line_no: r for r in O.typed_orders(df).collect()}
    missing = {"", "NA"}
    for i, line in enumerate(lines):
        fields = next(csv.reader(io.StringIO(line)))
        line_no = i + 2
        if len(fields) != 10:
            assert line_no in bad and line_no not in typed
            continue
        assert line_no not in bad
        row = typed[line_no]
        for name in ("ProductName", "Category", "OrderDate", "City", "PaymentMethod", "OrderStatus"):
            value = fields[O.ORDER_COLUMNS.index(name)]
            assert getattr(row, name) == (None if value in missing else value)
