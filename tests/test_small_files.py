import gzip
import os

from wickline.schema import CANDLE_FIELDS
from wickline.sources import files, sinks


def _write(root, texts):
    for path, text in texts.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", newline="") as out:
            out.write(text)


def test_payload_files_are_not_listed_on_the_driver(spark, scratch):
    # Payloads made up for the test.
    texts = {"AAA_20250326_045550.json": "[1]", "a/b/c/d/AAA_20250326_045551.json": "[2", "a/BBB_20250326_045550.json": ""}
    _write(f"{scratch}/raw", {**texts, ".hidden/x.json": "[3]", "a/_temporary/x.json": "[4]"})
    found = sinks.read_payload_files(spark, f"{scratch}/raw")
    assert found.inputFiles() == []
    assert {row["archive_path"]: row["payload"] for row in found.collect()} == texts


def test_feed_files_read_by_tasks_equal_those_read_by_spark(spark, scratch, monkeypatch):
    header = ",".join(CANDLE_FIELDS)
    # Candle files made up for the test, some of them damaged on purpose.
    _write(f"{scratch}/feed", {
        "AAA_20250401_000000.csv": f"{header}\n1,2.5,3,4,5,6,7,8,9,10,11,0\n",
        "a/b/c/d/AAA_20250401_000100.csv": f"\n{header}\r\n\r\n1,x,NaN,\"4\",5\r\n \n,\n2,1,2,3,4,5,6,7,8,9,10,11,12,13",
        "a/o d%d[1].csv": f"{header}\r7,1\r",
        "a/symbol=BBB/part-0.csv": header,
        "_x/hidden.csv": f"{header}\n1,2\n",
        "nothing.csv": "",
    })
    with gzip.open(f"{scratch}/feed/a/packed.csv.gz", "wt") as out:
        out.write(f"{header}\n8,1\n")
    by_tasks = files.read_feed_csv(spark, f"{scratch}/feed")
    assert by_tasks.inputFiles() == []
    monkeypatch.setattr(files, "mounted_folder", lambda *_: None)
    by_spark = files.read_feed_csv(spark, f"{scratch}/feed")
    assert by_tasks.dtypes == by_spark.dtypes
    rows = sorted(map(repr, by_tasks.collect()))
    assert rows == sorted(map(repr, by_spark.collect())) and len(rows) == 6
