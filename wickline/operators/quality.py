"""Data-quality reports on the poller's responses and stored payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import computed_once, parse_array
from .ingest import HTTP_OK


def response_status_counts(responses: DataFrame) -> DataFrame:
    """Per symbol and HTTP status: requests logged and candle payloads they yielded.

    Status NULL is the group of requests that got no response.
    """
    good_body = F.when(F.col("status") == HTTP_OK, F.col("body"))
    opened = computed_once(responses.select("symbol", "status", "body"), _elements=parse_array(good_body))
    yielded = F.size("_elements") >= 1
    return opened.groupBy("symbol", "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.coalesce(yielded, F.lit(False))).alias("payloads"),
    )


def reject_reason_counts(checked: DataFrame) -> DataFrame:
    """Per symbol and reject reason (NULL for valid payloads): how many payloads."""
    return checked.groupBy("symbol", "reject_reason").agg(F.count(F.lit(1)).alias("payloads"))
