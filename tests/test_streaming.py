"""Streaming jobs on small inputs written by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import threading
import time

from keyfold.costs import LANDING_SCHEMA
from keyfold.sources.history import empty_like
from keyfold.sources.landing import stream_landing_folder
from keyfold.sources.writers import FEWEST_WRITE_TASKS
from keyfold.streaming import alerts_stream, landing_stream


def _deliver(root: str, rel: str, records, when: float) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(records if isinstance(records, str) else json.dumps(records, indent=2))
    os.utime(path, (when, when))


def test_landing_stream_drops_late_and_repeated_deliveries(spark):
    base = tempfile.mkdtemp(prefix="keyfold-test-")
    landing, out, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    now = time.time() - 100
    rec = [{"product_id": "0001", "start_date": "2024-03-01", "end_date": "2024-03-31", "cogs": 1.5}]
    # Made-up deliveries, in arrival order: a batch, a late one (4 days older), a repeat, a newer batch.
    _deliver(landing, "file_id=20240310T020000/region_code=R1/a.json", rec, now)
    _deliver(landing, "file_id=20240306T020000/region_code=R1/b.json", [{"product_id": "0002"}], now + 1)
    _deliver(landing, "file_id=20240310T020000/region_code=R1/c.json", rec, now + 2)
    _deliver(landing, "file_id=20240311T020000/region_code=R2/d.json", [{"product_id": "0003", "cogs": 2}], now + 3)
    stream = stream_landing_folder(spark, landing, files_per_trigger=1)
    landing_stream.start_landing_stream(stream, out, checkpoint).awaitTermination()
    kept = sorted((r["product_id"], r["file_id"]) for r in landing_stream.ingested_records(spark, out).collect())
    assert kept == [("0001", "20240310T020000"), ("0003", "20240311T020000")]
    reasons = sorted((os.path.basename(r["path"]), r["reason"]) for r in landing_stream.stream_quarantine(spark, out).collect())
    assert reasons == [("b.json", "late_delivery"), ("c.json", "duplicate_delivery")]
    # A restart with nothing new adds nothing.
    landing_stream.start_landing_stream(stream_landing_folder(spark, landing), out, checkpoint).awaitTermination()
    assert landing_stream.ingested_records(spark, out).count() == 2


def test_alerts_do_not_depend_on_how_a_batch_is_split(spark):
    base = tempfile.mkdtemp(prefix="keyfold-test-")
    # Made-up costs, one file each. The second batch comes in two parts; its
    # second part raises an alert for b and takes one back for c.
    parts = [
        [("b", 10.0, "T1"), ("c", 20.0, "T1"), ("d", 4.0, "T1")],
        [("b", 11.0, "T2"), ("c", 5.0, "T2"), ("d", 4.0, "T2")],
        [("b", 30.0, "T2"), ("c", 21.0, "T2"), ("e", 1.0, "T2")],
        [("b", 31.0, "T3"), ("c", 60.0, "T3"), ("d", None, "T3"), ("e", 2.0, "T3")],
    ]
    schema = "product_id string, cogs double, file_id string"
    now = time.time() - 100
    for i, rows in enumerate(parts):
        frame = spark.createDataFrame(rows, schema).selectExpr("*", "cogs AS acogs", "cogs AS ocogs")
        frame.coalesce(1).write.parquet(f"{base}/part{i}")
        os.makedirs(f"{base}/source", exist_ok=True)
        name = next(f for f in os.listdir(f"{base}/part{i}") if f.endswith(".parquet"))
        os.rename(f"{base}/part{i}/{name}", f"{base}/source/{i}.parquet")
        os.utime(f"{base}/source/{i}.parquet", (now + i, now + i))
    wanted = [("b", "T2", "T1", 10.0, 30.0), ("c", "T3", "T2", 21.0, 60.0), ("e", "T3", "T2", 1.0, 2.0)]
    key = [frame.schema["product_id"]]
    for files in (1, 2, 4):
        stream = spark.readStream.schema(frame.schema).option("maxFilesPerTrigger", files).parquet(f"{base}/source")
        alerts_stream.start_cost_alerts(stream, ["product_id"], f"{base}/out{files}", f"{base}/ck{files}").awaitTermination()
        assert sorted(map(tuple, alerts_stream.cost_alerts(spark, f"{base}/out{files}", key).collect())) == wanted


def test_a_silent_region_raises_one_alert_also_across_restarts(spark):
    from keyfold.streaming.silence_stream import silence_alerts, start_silence_alerts

    root = tempfile.mkdtemp(prefix="keyfold-test-")
    start = dt.datetime(2024, 1, 1)
    # Hours at which made-up files arrive: one region falls silent twice, one is too new, one never stops.
    runs = [
        [("R1", 0), ("R1", 24), ("R1", 48), ("R2", 49), ("R2", 50), ("R3", 0), ("R3", 30), ("R3", 60), ("R3", 96)],
        [("R3", 97), ("R3", 140)],
        [("R1", 150), ("R3", 180), ("R3", 198)],
        [("R3", 199), ("R1", 198), ("R3", 240)],
        [("R3", 246), ("R3", 250)],
    ]
    seen = []
    for run, arrivals in enumerate(runs):
        rows = [(region, start + dt.timedelta(hours=hour)) for region, hour in arrivals]
        spark.createDataFrame(rows, "region_code string, received_at timestamp_ntz").coalesce(1).write.mode("append").parquet(f"{root}/in/{run}")
        stream = spark.readStream.schema("region_code string, received_at timestamp_ntz").parquet(f"{root}/in/*")
        start_silence_alerts(stream, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
        seen.append(sorted((r.region_code, int((r.silent_since - start).total_seconds()) // 3600, r.alert_at - r.silent_since) for r in silence_alerts(spark, f"{root}/alerts").collect()))
    two_days = dt.timedelta(hours=48)
    first, second = ("R1", 48, two_days), ("R1", 198, two_days)
    # At hour 246 exactly 48 hours have passed; the alert comes once it is more.
    assert seen == [[], [first], [first], [first], [first, second]]


def test_outputs_of_a_landing_micro_batch_are_written_side_by_side(spark, monkeypatch):
    together, write = threading.Barrier(4, timeout=60), landing_stream.write_epoch

    def write_with_the_others(rows, root, name, epoch):
        if name != "stamps":
            together.wait()
        return write(rows, root, name, epoch)

    monkeypatch.setattr(landing_stream, "write_epoch", write_with_the_others)
    root = tempfile.mkdtemp(prefix="keyfold-test-")
    # Made-up deliveries.
    rows = [(f"p{i}", "20240310T020000", "R1", dt.datetime(2024, 3, 10, i), '[{"product_id": "1"}]') for i in range(2)]
    batch = spark.createDataFrame(rows, "path string, file_id string, region_code string, received_at timestamp_ntz, content string")
    landing_stream.record_micro_batch(batch, 0, root)
    assert [r.path for r in landing_stream.ingested_records(spark, root).collect()] == ["p0"]
    assert [tuple(r)[2:] for r in landing_stream.hourly_counts(spark, root).collect()] == [(2, 42)]


def test_reading_what_is_not_there_yet_needs_no_task(spark):
    nothing = empty_like(spark, spark.range(1).schema)
    assert "LocalRelation <empty>" in nothing._jdf.queryExecution().optimizedPlan().toString()


def test_silence_alerts_keep_no_state_store_for_each_shuffle_partition(spark):
    from keyfold.streaming.silence_stream import start_silence_alerts

    root = tempfile.mkdtemp(prefix="keyfold-test-")
    rows = [("R1", dt.datetime(2024, 1, 1, hour)) for hour in range(3)]
    spark.createDataFrame(rows, "region_code string, received_at timestamp_ntz").write.parquet(f"{root}/in")
    stream = spark.readStream.schema("region_code string, received_at timestamp_ntz").parquet(f"{root}/in")
    query = start_silence_alerts(stream, f"{root}/alerts", f"{root}/checkpoint")
    query.awaitTermination()
    assert sum(operator.numShufflePartitions for operator in query.lastProgress.stateOperators) == 0


def test_few_deliveries_are_not_spread_over_all_shuffle_partitions(spark):
    root = tempfile.mkdtemp(prefix="keyfold-test-")
    # Made-up deliveries.
    rows = [(f"p{i}", "20240310T020000", "R1", dt.datetime(2024, 3, 10), f'[{{"product_id": "{i}"}}]') for i in range(100)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        landing_stream.record_micro_batch(spark.createDataFrame(rows, LANDING_SCHEMA), 0, root)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([f for f in os.listdir(f"{root}/kept/epoch=0") if f.endswith(".parquet")]) <= FEWEST_WRITE_TASKS
    assert landing_stream.ingested_records(spark, root).count() == 100
