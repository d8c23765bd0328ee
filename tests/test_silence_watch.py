"""Warnings about symbols whose files stop arriving (all files are made up for the tests)."""

import datetime as dt
import os
import time

from candles import START
from wickline.streaming.silence import arriving_files, read_silences, start_silence_watch, wait_until_read


def _land(folder, symbol, at, number=0):
    """A file with nothing but a header, as old as ``at``."""
    path = os.path.join(folder, f"{symbol}_20250101_{number:06d}.csv")
    hidden = os.path.join(folder, f"_{symbol}_{number}")
    with open(hidden, "w") as out:
        out.write("open_time\n")
    os.utime(hidden, (at, at))
    os.rename(hidden, path)


def _run(spark, folder, out, minutes, files):
    query = start_silence_watch(arriving_files(spark, folder, files), out, minutes, "0 seconds")
    wait_until_read(query, 60)
    query.stop()


def test_borders_of_batches_and_restarts_change_nothing(spark, scratch):
    start = START.timestamp()
    # Minutes at which files of each symbol arrive; exactly ten minutes are no silence.
    arrivals = {"AAA": [0, 5, 15, 26, 27, 60], "BBB": [3], "CCC": [0, 10.001, 20.001]}
    expected = {("AAA", 15, 26), ("AAA", 27, 60), ("AAA", 60, None), ("BBB", 3, None), ("CCC", 0, 10.001), ("CCC", 20.001, None)}
    landed = sorted((minute, symbol) for symbol, minutes in arrivals.items() for minute in minutes)
    for files, steps in ((100, [len(landed)]), (2, [3, 4, len(landed)])):
        folder, out = os.path.join(scratch, f"files-{files}"), os.path.join(scratch, f"out-{files}")
        os.makedirs(folder)
        done = 0
        for step in steps:
            for number in range(done, step):
                minute, symbol = landed[number]
                _land(folder, symbol, start + minute * 60, number)
            if not done:
                _land(folder, "no symbol here", start)
            done = step
            _run(spark, folder, out, 10, files)
        rows = read_silences(spark, out).collect()

        def minute(at):
            return None if at is None else round((at.replace(tzinfo=dt.timezone.utc).timestamp() - start) / 60, 3)

        assert len(rows) == len(expected)
        assert {(r["symbol"], minute(r["last_arrived_at"]), minute(r["resumed_at"])) for r in rows} == expected


def test_warns_without_any_new_file(spark, scratch):
    folder, out = os.path.join(scratch, "files"), os.path.join(scratch, "out")
    os.makedirs(folder)
    limit = 8 / 60
    query = start_silence_watch(arriving_files(spark, folder), out, limit, "0 seconds")
    try:
        _land(folder, "AAA", time.time())
        wait_until_read(query, 60)
        before = read_silences(spark, out, limit).count()
        until = time.time() + 60
        while not read_silences(spark, out, limit).count() and time.time() < until:
            time.sleep(0.5)
        row, = read_silences(spark, out, limit).collect()
        assert before == 0 and row["resumed_at"] is None
        _land(folder, "AAA", time.time(), 1)
        wait_until_read(query, 60)
        assert [r["resumed_at"] is None for r in read_silences(spark, out, limit).orderBy("last_arrived_at").collect()][0] is False
    finally:
        query.stop()
