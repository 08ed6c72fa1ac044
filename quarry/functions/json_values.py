"""Column expressions that read values out of JSON request bodies.

Bodies are parsed with ``from_json`` into a struct whose field is a VARIANT, which
keeps the JSON type of the member (string, integer, decimal, boolean, array...) and,
for repeated members, the last one. All of it is JVM-side; no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around numeric text: the characters Python's str.strip() removes.
_SPACE = r"[\s\x1c-\x1f]"
_TRIM = rf"(?U)^{_SPACE}+|{_SPACE}+$"
# Integer text: optional sign, digits with single underscores between them, and an
# optional fraction made only of zeros ('42', '-7', '1_000', '5.0').
_INTEGER_TEXT = r"^[+-]?[0-9]+(_[0-9]+)*(\.0*)?$"
# The next JSON number after anything else; strings are passed over whole.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def alone(json_text: Column, kind: str) -> Column:
    """The text's single JSON value of type ``kind``, or null if anything else stands there.

    Spark's parser stops after the first value, whatever follows it. Within brackets that
    would have to be a bracket, within braces a brace, so no text passes as both.
    """
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), f"array<{kind}>", strict)
    named = F.from_json(F.concat(F.lit('{"v":'), json_text, F.lit("}")), f"v {kind}", strict)
    return F.when((F.size(listed) == 1) & named["v"].isNotNull(), listed[0])


def member(json_text: Column, name: str) -> Column:
    """The member ``name`` of a JSON object as a VARIANT (the last one if repeated)."""
    return alone(json_text, f"struct<`{name}`: variant>")[name]


def written_number(json_text: Column, name: str) -> Column:
    """The text of the number that is a JSON object's member ``name``, digit for digit.

    Spark's JSON readers round numbers that have an exponent or very many digits, so all
    numbers are made strings first.
    """
    return F.variant_get(member(F.regexp_replace(json_text, _NUMBER, '$1"$2"'), name), "$", "string")


def unwrap_json_string(json_text: Column) -> Column:
    """If the text is a JSON string literal, its decoded content; otherwise the text."""
    return F.when(json_text.rlike(r'\A\s*"'), alone(json_text, "string")).otherwise(json_text)


def string_member(json_text: Column, name: str) -> Column:
    """The member ``name`` when its value is a JSON string (escapes decoded), else null."""
    v = member(json_text, name)
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def exact_whole_number(number: Column) -> Column:
    """The 64-bit whole number that a JSON number's text denotes, or null if it has a fraction or is too large.

    The exponent moves the digits as text, so none is rounded away.
    """
    part = lambda k: F.regexp_extract(number, r"^-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$", k)
    digits = F.ltrim(F.concat(part(1), part(2)), F.lit("0"))
    counted = F.rtrim(digits, F.lit("0"))
    exponent = F.when(part(3) == "", 0).otherwise(part(3).try_cast("int"))
    zeros = F.length(digits) - F.length(counted) - F.length(part(2)) + exponent
    whole = F.concat(F.when(number.startswith("-"), "-").otherwise(""), counted, F.repeat(F.lit("0"), zeros))
    return F.when(counted == "", 0).when(zeros.between(0, 18), whole.try_cast("bigint"))


def whole_number(v: Column, written: Column) -> Column:
    """A VARIANT read as a 64-bit whole number, or null when it is not one.

    ``written`` is the text of the same JSON value, used if it is a number that a VARIANT rounds.

    Accepted: JSON integers; JSON numbers with a zero fraction (5.0, 1e3); true and
    false as 1 and 0; strings that, trimmed, are integer text as described above.
    Anything else (fractions, other text, lists, null, out of range) gives null.
    """
    kind = F.schema_of_variant(v)
    exact = F.try_variant_get(v, "$", "decimal(38,0)")
    is_int = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    # Variant decimals are stored without trailing zeros (5.0 becomes DECIMAL(1,0)),
    # so a decimal is whole exactly when its scale is 0.
    whole_decimal = kind.startswith("DECIMAL") & kind.endswith(",0)")
    numeric = (
        F.when(is_int, F.try_variant_get(v, "$", "bigint"))
        .when(whole_decimal, exact.try_cast("bigint"))
        .when(kind.isin("DOUBLE", "FLOAT"), exact_whole_number(written))
    )
    boolean = F.when(kind == F.lit("BOOLEAN"), F.variant_get(v, "$", "boolean").cast("bigint"))
    text = F.regexp_replace(F.variant_get(v, "$", "string"), _TRIM, "")
    from_text = F.when(
        (kind == F.lit("STRING")) & text.rlike(_INTEGER_TEXT),
        F.regexp_replace(F.replace(text, F.lit("_"), F.lit("")), r"\.0*$", "")
        .try_cast("decimal(38,0)")
        .try_cast("bigint"),
    )
    return F.coalesce(numeric, boolean, from_text)
