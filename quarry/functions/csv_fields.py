"""Column expressions for CSV records held one per line.

Records use a comma separator and double-quote quoting with doubled quotes inside;
nothing is trimmed. Fields are parsed by Spark's own CSV parser (``from_csv``) with
an explicit all-string schema; typing is then strict and explicit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "lineSep": "\n",
    # The parser allocates its input buffer for every record parsed; the default of a
    # million characters per line is wasted on one-line records.
    "inputBufferSize": "4096",
}

# Spellings read as a missing value (besides the empty field), as pandas reads them.
MISSING_SPELLINGS = [
    "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "null", "NULL", "None", "<NA>",
    "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# A quoted field: a quote counts only at the start of a field. Possessive repeats keep the
# matcher from recursing, so a field may have any length.
_QUOTED = r'(?:(?<=,)|\A)"[^"]*+(?:""[^"]*+)*+"'
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def field_count(line: Column) -> Column:
    """Number of fields: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED, "q")
    return F.size(F.split(unquoted, ",", -1))


def parse_record(line: Column, width: int) -> Column:
    """STRUCT<_c0..> of the first ``width`` fields, unquoted, parsed by Spark's CSV reader."""
    schema = ", ".join(f"_c{i} STRING" for i in range(width))
    return F.from_csv(line, schema, CSV_OPTIONS)


def record_fields(record: Column, width: int) -> Column:
    """ARRAY<STRING> of a parsed record's fields, for picking a field by position.

    Apply it to a column that already holds the parsed record, so the parser runs
    once per line rather than once per field.
    """
    return F.array(*[record[f"_c{i}"] for i in range(width)])


def missing_to_null(value: Column) -> Column:
    """Null for an empty field or any of the missing-value spellings."""
    return F.when(~(value.isin(MISSING_SPELLINGS) | (value == "")), value)


def to_long(value: Column) -> Column:
    """An optional sign and decimal digits fitting 64 bits, else null."""
    return F.when(value.rlike(_INTEGER), value.try_cast("bigint"))


def to_double(value: Column) -> Column:
    """A finite decimal number, exponent allowed, else null."""
    d = F.when(value.rlike(_DECIMAL), value.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
