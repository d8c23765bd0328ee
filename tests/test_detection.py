import math

from candles import flat_then_pump, raw_frame
from wickline.operators.detection import filter_pumps, top_pumps
from wickline.operators.history import history_candles
from wickline.operators.metrics import core_metrics
from wickline.operators.thresholds import fit_thresholds, volume_threshold_exact
from wickline.plans.history_jobs import flagged_history, pump_report
from wickline.sources.files import scan_candles


def _candles(spark, rows):
    return history_candles(scan_candles(raw_frame(spark, rows)))


def test_golden_pump(spark):
    candles = _candles(spark, flat_then_pump())
    t = fit_thresholds(core_metrics(candles)).collect()[0]
    assert math.isclose(t["returns_threshold"], 0.048405, abs_tol=1e-6)
    assert t["volume_threshold"] == 10
    pumps = filter_pumps(flagged_history(candles)).collect()
    assert len(pumps) == 1
    assert pumps[0]["volume"] == 210 and pumps[0]["rolling_avg_volume"] == 20
    top = top_pumps(filter_pumps(flagged_history(candles))).collect()
    assert math.isclose(top[0]["severity_score"], 0.945, rel_tol=1e-9)


def test_taker_ratio_of_exactly_seven_tenths_is_not_a_pump(spark):
    candles = _candles(spark, flat_then_pump(last_taker=147.0))
    assert filter_pumps(flagged_history(candles)).count() == 0


def test_fewer_than_twenty_candles_puts_threshold_at_the_maximum(spark):
    rows = flat_then_pump()[2:]
    candles = _candles(spark, rows)
    t = fit_thresholds(core_metrics(candles)).collect()[0]
    assert t["volume_threshold"] == 210
    assert filter_pumps(flagged_history(candles)).count() == 0


def test_single_candle_has_null_returns_threshold_and_no_pump(spark):
    candles = _candles(spark, flat_then_pump()[-1:])
    t = fit_thresholds(core_metrics(candles)).collect()[0]
    assert t["returns_threshold"] is None and t["volume_threshold"] == 210
    row = flagged_history(candles).collect()[0]
    assert row["price_jump"] is None and row["pump_flag"] is False


def test_ties_go_to_the_alphabetically_first_symbol(spark):
    rows = flat_then_pump("BBB") + flat_then_pump("CCC")
    report = pump_report(raw_frame(spark, rows), n=1).collect()
    assert [r["symbol"] for r in report] == ["BBB"]


def test_report_respects_n(spark):
    rows = flat_then_pump("BBB") + flat_then_pump("CCC") + flat_then_pump("DDD")
    assert pump_report(raw_frame(spark, rows), n=2).count() == 2
    assert pump_report(raw_frame(spark, rows), n=10).count() == 3


def test_exact_percentile_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    data = []
    for sym, n in (("A", 1), ("B", 19), ("C", 21), ("D", 997), ("E", 5000)):
        for _ in range(n):
            data.append((sym, float(rnd.choice([rnd.randint(0, 50), rnd.randint(0, 5000)]))))
    data += [("G", float(x)) for x in (1, 2, 3)] + [("G", float("nan"))] * 5  # rank falls on NaN
    data += [("H", float(x)) for x in range(100)] + [("H", float("nan"))]
    data.append(("F", None))
    df = spark.createDataFrame(data, "symbol string, volume double")
    settings = [
        {},
        {"accuracy": 50},
        {"accuracy": 50, "band_rows": 10, "buckets": 4},
    ]
    for kwargs in settings:
        got = {r["symbol"]: r["volume_threshold"] for r in volume_threshold_exact(df, **kwargs).collect()}
        for sym in "ABCDEH":
            values = sorted((v for s, v in data if s == sym), key=lambda x: (math.isnan(x), x))
            k = math.ceil(len(values) * 95 / 100)
            assert got[sym] == values[k - 1], (sym, kwargs)
        assert math.isnan(got["G"])
        assert got["F"] is None

def _pump_then_dump(symbol="DDD"):
    from candles import raw_row

    name = symbol + "-1m-2025-01.csv"
    rows = [raw_row(name, m, 100, 101, 99, 100 + (m % 3 - 1) * 0.1, 10, 1000, 5) for m in range(40)]
    rows.append(raw_row(name, 40, 100, 110, 100, 110, 300, 33000, 280))  # pump
    rows += [raw_row(name, 41 + m, 110, 111, 109, 110, 10, 1100, 5) for m in range(10)]
    rows.append(raw_row(name, 51, 110, 110, 90, 90, 400, 36000, 20))  # dump, 11 candles after the pump
    rows += [raw_row(name, 52 + m, 90, 91, 89, 90, 10, 900, 5) for m in range(70)]
    rows.append(raw_row(name, 122, 90, 90, 70, 70, 500, 35000, 25))  # dump, long after the pump
    return rows


def test_dumps_are_found_and_marked_after_pumps(spark):
    from wickline.operators.detection import detect_dumps

    dumps = detect_dumps(_candles(spark, _pump_then_dump())).orderBy("open_time").collect()
    assert [d["after_pump"] for d in dumps] == [True, False]
    assert all(d["returns"] < 0 and d["dump_severity"] > 0 for d in dumps)


def test_dump_windows_split_into_blocks_are_exact(spark):
    from wickline.operators.detection import detect_dumps

    candles = _candles(spark, _pump_then_dump("DDD") + _pump_then_dump("EEE"))
    whole = sorted(tuple(r) for r in detect_dumps(candles, block_rows=None).collect())
    blocked = sorted(tuple(r) for r in detect_dumps(candles, block_rows=60).collect())
    assert whole == blocked and len(whole) == 4
