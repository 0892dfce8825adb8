"""Scalar value functions: hashing, casting, flags, text, JSON and base64."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Text values read as true or false by ``text_to_boolean`` (trimmed, any case).
TRUE_WORDS = ["1", "t", "true", "y", "yes"]
FALSE_WORDS = ["0", "f", "false", "n", "no"]

# Standard (RFC 4648) base64: the 64-letter alphabet, padded to a multiple of 4.
_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the columns' text concatenated with no separator.

    ``concat`` (not ``concat_ws``) keeps the formula honest: a null part gives a
    null key instead of silently hashing fewer parts.
    """
    return F.md5(F.concat(*[_col(c).cast("string") for c in cols]))


def cast_columns(df: DataFrame, types: dict[str, DataType | str]) -> DataFrame:
    """Cast named columns, turning unconvertible values into null rather than errors."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def text_to_boolean(c: Column | str) -> Column:
    """Trimmed, case-insensitive yes/no text to boolean; other text gives null."""
    t = F.lower(F.trim(_col(c)))
    return (F.when(t.isin(TRUE_WORDS), F.lit(True))
             .when(t.isin(FALSE_WORDS), F.lit(False)))


def flags_to_boolean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sparse text flags to booleans in one projection: null (not observed) is false."""
    return df.withColumns({
        c: F.when(F.col(c).isNull(), F.lit(False)).otherwise(text_to_boolean(c)) for c in cols
    })


def truncate_decimal(c: Column | str, precision: int = 18) -> Column:
    """Cut a number toward zero into a scale-0 decimal (32.7 -> 32, -0.5 -> 0)."""
    return _col(c).cast("long").cast(f"decimal({precision},0)")


def lowercase(c: Column | str) -> Column:
    """Locale-independent Unicode lower case."""
    return F.lower(_col(c))


def split_item(c: Column | str, sep: str, i: int) -> Column:
    """The ``i``-th piece (0-based) of the column's text split on a literal separator."""
    return F.get(F.split(_col(c).cast("string"), _quote_regex(sep)), i)


def _quote_regex(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in sep)


def year_text(d: Column | str) -> Column:
    """Year of a date as 4-digit text ('1985', '0987')."""
    return F.lpad(F.year(_col(d)).cast("string"), 4, "0")


def is_standard_base64(c: Column | str) -> Column:
    """True when the text is valid, padded standard base64."""
    return _col(c).rlike(_BASE64)


def decode_base64(c: Column | str) -> Column:
    """Standard base64 text to UTF-8 text; invalid input gives null, never an error."""
    c = _col(c)
    return F.when(is_standard_base64(c), F.try_to_binary(c, F.lit("base64")).cast("string"))


def parse_json(c: Column | str, schema) -> Column:
    """Text that is one JSON object to a typed struct; other text and mismatched fields give nulls.

    Dates must be complete, as ``yyyy-MM-dd``.
    """
    return F.when(is_json_object(c), F.from_json(_col(c), schema, {"mode": "PERMISSIVE", "dateFormat": "yyyy-MM-dd"}))


def is_json_object(c: Column | str) -> Column:
    """True when the text is one complete JSON object and nothing follows it."""
    # Spark's JSON functions stop after the first value; as an array's only item it must be all there is.
    alone = F.json_array_length(F.concat(F.lit("["), _col(c), F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(_col(c)).isNotNull() & alone, F.lit(False))


def row_to_json(df: DataFrame) -> Column:
    """The whole row as JSON text."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def array_item_field(c: Column | str, i: int, field: str) -> Column:
    """One field of the ``i``-th array element; null when the array is shorter."""
    return F.get(_col(c), i).getField(field)


def first_true_label(flags: dict[str, Column | str]) -> Column:
    """The label of the first flag that is true, in the given order; otherwise null."""
    items = list(flags.items())
    label, flag = items[0]
    out = F.when(_col(flag), F.lit(label))
    for label, flag in items[1:]:
        out = out.when(_col(flag), F.lit(label))
    return out


def display_value(c: Column | str, default: str = "---") -> Column:
    """Text shown for an empty board slot."""
    return F.coalesce(_col(c).cast("string"), F.lit(default))


def any_missing(cols: list[str], string_cols: set[str]) -> Column:
    """True when any column is null, or (for text columns) the empty string."""
    tests = [F.col(c).isNull() | (F.col(c) == "") if c in string_cols else F.col(c).isNull()
             for c in cols]
    return reduce(lambda a, b: a | b, tests)


def map_of_records(names: list[str], key: str = "element", value: str = "content") -> Column:
    """Nest the non-null named columns as ``map<name, struct<key, value>>``."""
    entries = F.array(*[
        F.struct(F.lit(n).alias("key"),
                 F.struct(F.lit(n).alias(key), F.col(n).cast("string").alias(value)).alias("value"))
        for n in names
    ])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"][value].isNotNull()))
