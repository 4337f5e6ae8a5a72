"""Column expressions that validate and decode vendor response bodies.

A body is one JSON array of flat objects. Every field is decoded as text and
then converted, because the vendor sometimes sends numbers as strings. The
checks below run inside Spark's generated code; no Python touches a body.

Validation gives the first failing reason, in this order:

``status``     the HTTP status is not 200 (or no answer came);
``not_array``  the body is null, blank, or not one complete JSON array;
``null_key``   a record lacks its key field (see ``KEY_FIELDS``);
``bad_date``   a date that is not a valid ``yyyy-mm-dd``;
``bad_number`` a price or volume that is neither a JSON number, null, nor a
               string holding a decimal number.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEEDS = ("exchanges", "tickers", "history", "bulk", "splits")

# Field names of each feed's records, exactly as the vendor spells them.
FEED_FIELDS = {
    "exchanges": ["Code", "Name", "OperatingMIC", "Country", "Currency"],
    "tickers": ["Code", "Name", "Country", "Exchange", "Currency", "Type"],
    "history": ["date", "open", "high", "low", "close", "adjusted_close", "volume"],
    "bulk": ["code", "date", "open", "high", "low", "close", "adjusted_close", "volume"],
    "splits": ["date", "split"],
}

# Fields that must be present and non-null in every record of a feed.
KEY_FIELDS = {
    "exchanges": ["Code"],
    "tickers": ["Code", "Exchange"],
    "history": ["date"],
    "bulk": ["code", "date"],
    "splits": ["date"],
}

DATE_FIELD = {"history": "date", "bulk": "date", "splits": "date"}

NUMBER_FIELDS = ["open", "high", "low", "close", "adjusted_close", "volume"]
NUMERIC_FEEDS = ("history", "bulk")

_DECIMAL = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def record_schema(feed: str) -> T.ArrayType:
    return T.ArrayType(
        T.StructType([T.StructField(f, T.StringType(), True) for f in FEED_FIELDS[feed]])
    )


def trimmed(body: Column) -> Column:
    """The body without surrounding blanks and line breaks."""
    return F.btrim(body, F.lit(" \t\r\n"))


def records(feed: str, body: Column) -> Column:
    """The body decoded as an array of records with text fields."""
    return F.from_json(body, record_schema(feed))


def is_one_array(body: Column) -> Column:
    """True when the whole body is one JSON array, with nothing after it.

    Spark's parsers stop at the end of the first value. Wrapped in an object, a body with more
    behind its array fails to parse; wrapped in an array, one that closes too often or holds
    several values does not have exactly one element.
    """
    t = trimmed(body)
    strict = {"allowSingleQuotes": "false"}
    within = F.from_json(F.concat(F.lit('{"r":'), t, F.lit("}")), "r array<string>", strict)["r"]
    alone = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<array<string>>", strict)
    return F.coalesce(t.startswith("[") & t.endswith("]") & within.isNotNull() & (F.size(alone) == 1), F.lit(False))


def array_length(body: Column) -> Column:
    """Length of the body's array, or null if the body is not one complete array."""
    return F.when(is_one_array(body), F.json_array_length(trimmed(body)))


def is_array(body: Column, recs: Column) -> Column:
    """True when the body is one complete JSON array, whatever its elements; ``recs`` is the decoded body."""
    return is_one_array(body) & (recs.isNotNull() | F.json_array_length(trimmed(body)).isNotNull())


def to_date(text: Column) -> Column:
    """Strict ``yyyy-mm-dd`` to date; null for anything else, including 2024-02-30."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def to_number(text: Column) -> Column:
    """Decimal text to double; null for null or non-decimal text such as 'NA'."""
    return F.when(text.rlike(_DECIMAL), F.trim(text).try_cast("double"))


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, conditions)


def _is_bad_number(text: Column) -> Column:
    return text.isNotNull() & ~text.rlike(_DECIMAL)


def _is_bad_date(text: Column) -> Column:
    return text.isNotNull() & to_date(text).isNull()


# bits of the defect mask, one per failing reason that records can cause
NULL_KEY, BAD_DATE, BAD_NUMBER = 1, 2, 4


def defects(feed: str, recs: Column) -> Column:
    """Bit mask of the defects found in any record, in one pass over the array.

    ``NULL_KEY`` a record (or a non-object element) lacks a key field,
    ``BAD_DATE`` a non-null date is not a valid yyyy-mm-dd, ``BAD_NUMBER`` a
    price or volume is neither a JSON number, null nor a decimal string.
    """
    def bits(r: Column) -> Column:
        b = F.when(r.isNull() | _any([r[k].isNull() for k in KEY_FIELDS[feed]]), NULL_KEY).otherwise(0)
        if feed in DATE_FIELD:
            b = b.bitwiseOR(F.when(_is_bad_date(r[DATE_FIELD[feed]]), BAD_DATE).otherwise(0))
        if feed in NUMERIC_FEEDS:
            b = b.bitwiseOR(F.when(_any([_is_bad_number(r[f]) for f in NUMBER_FIELDS]), BAD_NUMBER).otherwise(0))
        return b

    return F.aggregate(F.transform(recs, bits), F.lit(0), lambda acc, x: acc.bitwiseOR(x))


def _bad_status(status: Column) -> Column:
    return status.isNull() | (status != 200)


def reason_of(feed: str, status: Column, body: Column, recs: Column, mask: Column) -> Column:
    """First failing reason from precomputed ``recs`` and ``defects`` mask; null when usable."""
    def has(bit: int) -> Column:
        return mask.bitwiseAND(bit) != 0

    out = (
        F.when(_bad_status(status), F.lit("status"))
        .when(~is_array(body, recs), F.lit("not_array"))
        .when(recs.isNull() | has(NULL_KEY), F.lit("null_key"))
    )
    if feed in DATE_FIELD:
        out = out.when(has(BAD_DATE), F.lit("bad_date"))
    if feed in NUMERIC_FEEDS:
        out = out.when(has(BAD_NUMBER), F.lit("bad_number"))
    return out


def reason(feed: str, status: Column, body: Column) -> Column:
    """First failing reason of a response of ``feed``, or null when it is usable."""
    recs = records(feed, body)
    return reason_of(feed, status, body, recs, defects(feed, recs))


def with_checks(df, feed: str):
    """``df`` (responses of one feed) with ``_recs``, ``_mask`` and ``_reason`` columns.

    Each is its own projection, so the body is decoded once per row however
    many checks read the records.
    """
    df = df.withColumn("_recs", records(feed, F.col("body")))
    df = df.withColumn("_mask", defects(feed, F.col("_recs")))
    return df.withColumn(
        "_reason", reason_of(feed, F.col("status"), F.col("body"), F.col("_recs"), F.col("_mask"))
    ).drop("_mask")


def with_any_feed_reason(df, name: str = "reason", feeds=FEEDS, *, keep_records: bool = False):
    """``df`` (responses of mixed feeds) with the first failing reason in column ``name``.

    Each row is decoded by its own feed's schema only; decoded records and
    defect masks are separate projections so every body is parsed once.
    ``keep_records`` leaves each feed's records in a column ``_recs_FEED``.
    """
    for f in feeds:
        df = df.withColumn(f"_recs_{f}", F.when(F.col("feed") == f, records(f, F.col("body"))))
    for f in feeds:
        df = df.withColumn(f"_mask_{f}", defects(f, F.col(f"_recs_{f}")))
    status, body = F.col("status"), F.col("body")
    out = None
    for f in feeds:
        expr = reason_of(f, status, body, F.col(f"_recs_{f}"), F.col(f"_mask_{f}"))
        out = F.when(F.col("feed") == f, expr) if out is None else out.when(F.col("feed") == f, expr)
    # an unknown feed is judged on its status and array shape alone
    generic = F.when(_bad_status(status), F.lit("status")).when(array_length(body).isNull(), F.lit("not_array"))
    helpers = [f"_mask_{f}" for f in feeds] + ([] if keep_records else [f"_recs_{f}" for f in feeds])
    return df.withColumn(name, out.otherwise(generic)).drop(*helpers)
