"""Reject reasons against a plain-Python reading of the rules, on generated payloads.

Payloads are made up for the test: random mixes of integers, decimal
strings, padded strings, NaN, nulls, nested arrays, wrong lengths and
cut-off JSON.
"""

import json
import math
import random
import re

from wickline.functions.payloads import reject_reason

INTEGER_POSITIONS = (0, 6, 8)
INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")

INT_POOL = [1735689600000000, 0, -1, 4, 12, "12", " 12 ", "+5", "3.7", 3.7, "abc", None, True, [1], "1e3"]
DOUBLE_POOL = ["100", "102", "99", "101", "103", " 12 ", "NaN", "abc", "n/a", "-1", "1e3", "0", "1.5",
               100.5, 99, 0, -2.5, None, False, {"a": 1}]


def as_int(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, str) and INT_TEXT.match(x):
        return int(x.strip())
    return None


def as_double(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x.strip())
        except ValueError:
            return None
    return None


def expected_reason(text):
    try:
        arr = json.loads(text)
    except ValueError:
        return "malformed_json"
    if not isinstance(arr, list):
        return "malformed_json"
    if len(arr) != 12:
        return "field_count"
    values = [as_int(arr[i]) if i in INTEGER_POSITIONS else as_double(arr[i]) for i in range(11)]
    if any(v is None for v in values):
        return "field_type"
    open_time, _, high, low, close, volume, _, _, trades = values[:9]
    if open_time <= 0:
        return "open_time"
    if any(math.isnan(x) for x in (low, close, high)) or not (low <= close <= high):
        return "price_band"
    if volume < 0:
        return "volume"
    if trades < 0:
        return "trade_count"
    return None


def generated_payloads(n, seed=11):
    rnd = random.Random(seed)
    good = [1735689600000000, "100", "102", "99", "101", "10", 1735689659999999, "1005", 4, "6", "603", "0"]
    out = []
    for _ in range(n):
        p = list(good)
        for _ in range(rnd.choice([0, 0, 1, 1, 2, 3])):
            i = rnd.randrange(12)
            p[i] = rnd.choice(INT_POOL if i in INTEGER_POSITIONS else DOUBLE_POOL)
        roll = rnd.random()
        if roll < 0.05:
            p = p[: rnd.choice([10, 11])]
        elif roll < 0.08:
            p = p + ["extra"]
        text = json.dumps(p)
        if rnd.random() < 0.04:
            text = text[: rnd.randrange(1, len(text))]
        out.append(text)
    return out


def test_reject_reasons_match_brute_force(spark):
    payloads = generated_payloads(3000)
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id long, payload string")
    got = {r["id"]: r["r"] for r in df.select("id", reject_reason("payload").alias("r")).collect()}
    mismatches = [(p, got[i], expected_reason(p)) for i, p in enumerate(payloads) if got[i] != expected_reason(p)]
    assert not mismatches, mismatches[:5]
    assert len({expected_reason(p) for p in payloads}) == 8
