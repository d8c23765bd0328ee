"""Decoding and checking positional candle payloads.

A payload is the JSON text of one candle array, as the exchange returns it:
``[1744074000000000, "2.3385", ..., 19, "44774.0", "104731.7", "0"]`` --
integers unquoted, decimals as strings. Everything here is a column
expression, so decoding and validation run inside whole-stage code
generation with no Python in the hot path.

Decoding rules
    * The payload is parsed as a JSON array of raw element texts.
    * Positions 0, 6 and 8 become integers: a JSON integer or a string holding
      one (sign allowed, surrounding white space ignored). A fraction such as
      ``12.7`` gives NULL instead of being truncated.
    * Other numeric positions become doubles from a JSON number or numeric
      string; ``"NaN"`` gives NaN.
    * Position 11 (``ignore``) is kept as text.
    * A missing position, or a payload that is not a JSON array, gives NULL.

Validation is one ordered ``CASE``: the first failed check names the reject
reason, and a valid payload gets NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import CANDLE_FIELDS, INTEGER_FIELDS

# Reject reasons, in the order the checks are applied.
REJECT_REASONS = (
    "malformed_json",
    "field_count",
    "field_type",
    "open_time",
    "price_band",
    "volume",
    "trade_count",
)

EXPECTED_FIELD_COUNT = 12

WHITE_SPACE = " \t\n\x0b\f\r"
# The characters of decimal numbers and of the white space around them.
DECIMAL_CHARACTERS = "0123456789+-.eE" + WHITE_SPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with new columns that later steps read but never compute again.

    Neighbouring projections and filters are merged when a plan is optimized,
    which copies a column's expression to every place that uses it. A parser
    call would so be copied once for each decoded field, and again for each use
    of that field. The output of a generator is not copied.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.drop(*columns).select("*", F.inline(F.array(row)))


#: Column with a payload's parsed array, added by :func:`with_parsed`.
PARSED = "_parsed"


def with_parsed(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add :data:`PARSED`, each payload's array of element texts, unless it is there already."""
    return df if PARSED in df.columns else computed_once(df, **{PARSED: parse_array(payload)})


def parse_array(payload: Column | str) -> Column:
    """``array<string>`` of raw element texts, or NULL when not a JSON array.

    The parser stops at the end of the first value. Inside an array with a
    known second element, text after the payload fails or adds elements.
    """
    wrapped = F.concat(F.lit("["), _col(payload), F.lit(",[]]"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(wrapped, "array<array<string>>", strict)
    # As the one element of an array, the parser's result is named once and tested there.
    whole = F.filter(F.array(parsed), lambda found: F.size(found) == 2)
    return F.get(F.get(whole, 0), 0)


def decode_element(arr: Column, position: int) -> Column:
    """Typed value of one position of a parsed payload array."""
    name = CANDLE_FIELDS[position]
    element = F.get(arr, position)
    if name == "ignore":
        return element
    if name in INTEGER_FIELDS:
        return element.try_cast("bigint")
    # The cast alone would also take "10d", "0x1p3", "Infinity" and "-NaN".
    decimal = F.translate(element, DECIMAL_CHARACTERS, "") == ""
    not_a_number = F.btrim(element, F.lit(WHITE_SPACE)) == "NaN"
    return F.when(decimal | not_a_number, element.try_cast("double"))


def fields_of_array(arr: Column) -> dict[str, Column]:
    """Column expressions for the twelve named fields of a parsed payload array."""
    return {name: decode_element(arr, i) for i, name in enumerate(CANDLE_FIELDS)}


def decode_payloads(df: DataFrame, payload: str = "payload", keep=()) -> DataFrame:
    """Named, typed candle fields of each payload, after the ``keep`` columns."""
    fields = fields_of_array(F.col(PARSED))
    return with_parsed(df, payload).select(*keep, *[fields[name].alias(name) for name in CANDLE_FIELDS])


# --- individual checks ---------------------------------------------------
# Each is judged alone and gives true, false, or NULL when its inputs do not
# decode. They take the parsed array or the decoded field expressions.


def check_field_count(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr) == EXPECTED_FIELD_COUNT)


def check_field_types(arr: Column) -> Column:
    all_decoded = F.lit(True)
    for i, name in enumerate(CANDLE_FIELDS[:11]):
        all_decoded = all_decoded & decode_element(arr, i).isNotNull()
    return F.when(arr.isNotNull(), all_decoded)


def check_open_time(open_time: Column) -> Column:
    return open_time > 0


def check_price_band(low: Column, close: Column, high: Column) -> Column:
    """Close within [low, high]; a NaN in any of the three fails."""
    inside = (low <= close) & (close <= high)
    no_nan = ~(F.isnan(low) | F.isnan(close) | F.isnan(high))
    return F.when(low.isNotNull() & close.isNotNull() & high.isNotNull(), inside & no_nan)


def check_volume(volume: Column) -> Column:
    """Negative volume fails; zero and NaN pass (Spark orders NaN above 0)."""
    return ~(volume < 0)


def check_trade_count(trade_count: Column) -> Column:
    return trade_count >= 0


def reject_reason(payload: Column | str) -> Column:
    """First failed check of a payload, in :data:`REJECT_REASONS` order, else NULL."""
    return reject_reason_of_array(parse_array(payload))


def reject_reason_of_array(arr: Column, fields: dict[str, Column] | None = None) -> Column:
    """First failed check of a parsed payload array (NULL array: not JSON).

    ``fields`` are the array's decoded fields, where they are there already.
    """
    f = fields or fields_of_array(arr)
    any_undecoded = F.lit(False)
    for name in CANDLE_FIELDS[:11]:
        any_undecoded = any_undecoded | f[name].isNull()
    band = check_price_band(f["low"], f["close"], f["high"])
    return (
        F.when(arr.isNull(), F.lit("malformed_json"))
        .when(F.size(arr) != EXPECTED_FIELD_COUNT, F.lit("field_count"))
        .when(any_undecoded, F.lit("field_type"))
        .when(f["open_time"] <= 0, F.lit("open_time"))
        .when(~band, F.lit("price_band"))
        .when(f["volume"] < 0, F.lit("volume"))
        .when(f["trade_count"] < 0, F.lit("trade_count"))
    )


def payload_checks(df: DataFrame, payload: str = "payload", keep=()) -> DataFrame:
    """One boolean column per check, each judged alone, after the ``keep`` columns."""
    arr = F.col(PARSED)
    f = fields_of_array(arr)
    return with_parsed(df, payload).select(
        *keep,
        check_field_count(arr).alias("field_count"),
        check_field_types(arr).alias("field_types"),
        check_open_time(f["open_time"]).alias("open_time"),
        check_price_band(f["low"], f["close"], f["high"]).alias("price_band"),
        check_volume(f["volume"]).alias("volume"),
        check_trade_count(f["trade_count"]).alias("trade_count"),
    )
