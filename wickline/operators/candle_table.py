"""One candle table from every place where candles are kept.

History files, archived payloads, files of the stream folder and logged responses
overlap, and each has faults of its own. Their rows are checked by the rules of
their kind. Of the valid candles of a symbol's minute one is kept, whole: a history
candle if there is one, since its minute was closed, else the one fetched last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.epochs import epoch_of_either_unit
from ..functions.names import feed_name_stamp, symbol_from_archive_name, symbol_from_feed_name
from ..schema import CANDLE_COLUMNS, DATA_FIELDS
from .history import row_reject_reason
from .ingest import DECODED, with_reject_reason

TABLE_COLUMNS = [*CANDLE_COLUMNS, "from_history", "fetched_at"]


def _checked(rows: DataFrame, table: str, symbol: Column, fetched_at: Column, reason: Column, history: bool) -> DataFrame:
    return rows.select(
        F.lit(table).alias("source_table"), symbol.alias("symbol"), *DATA_FIELDS,
        F.lit(history).alias("from_history"), fetched_at.alias("fetched_at"), reason.alias("reject_reason"),
    )


def checked_history(raw: DataFrame, table: str) -> DataFrame:
    """Rows of history files with their reject reason, NULL when valid."""
    symbol = symbol_from_archive_name("file_name")
    return _checked(raw, table, symbol, F.lit(None).cast("timestamp"), row_reject_reason(symbol), True)


def checked_feed(raw: DataFrame, table: str) -> DataFrame:
    """Rows of the stream folder's files with their reject reason."""
    symbol = symbol_from_feed_name("file_path")
    return _checked(raw, table, symbol, feed_name_stamp("file_path"), row_reject_reason(symbol), False)


def checked_payloads(payloads: DataFrame, table: str) -> DataFrame:
    """Payloads with their decoded fields and reject reason."""
    checked = with_reject_reason(payloads).select("symbol", "fetched_at", "reject_reason", f"{DECODED}.*")
    return _checked(checked, table, F.col("symbol"), F.col("fetched_at"), F.col("reject_reason"), False)


def table_candles(checked: DataFrame) -> DataFrame:
    """The valid rows as candles of the table, with epochs of either unit as timestamps."""
    times = {name: epoch_of_either_unit(name) for name in ("open_time", "close_time")}
    return checked.where("reject_reason is null").withColumns(times).select(*TABLE_COLUMNS)


def best_candles(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """One candle for each symbol and minute of both sides.

    History comes first, then the latest fetch, more trades, and more volume (NaN
    is the most). What still ties is decided by the other values, so the order and
    the split of the input change nothing.
    """
    rows = incoming if stored is None else stored.unionByName(incoming)
    first = ["from_history", "fetched_at", "trade_count", "volume"]
    values = [*first, *(name for name in TABLE_COLUMNS if name not in ("symbol", "open_time", *first))]
    best = rows.groupBy("symbol", "open_time").agg(F.max(F.struct(*values)).alias("_best"))
    return best.select("symbol", "open_time", "_best.*").select(*TABLE_COLUMNS)
