"""Files with given names, and scoring that notifications trigger.  Files and messages are made up for the tests."""

import datetime as dt
import json
import os
import random
import urllib.parse

import pytest
from polarity.operators import runs as R
from polarity.sources.named_files import write_named_files
from polarity.streaming import delays, notified, state

NAMES = ["batch/input/a b+c (1).csv", "batch/input/été[2]{x}*?.csv", "batch/input/x.out.csv", "batch/input/sub/x.out.csv", "batch/input/100%25.csv"]


def _message(event_id, received, *records, payload=None):
    day = dt.datetime(2026, 2, 1)
    records = [{"eventTime": (day + dt.timedelta(minutes=minute)).isoformat() + "Z", "eventName": name,
                "s3": {"bucket": {"name": bucket}, "object": {"key": urllib.parse.quote_plus(key, safe="/"), "size": 1, "sequencer": "0"}}}
               for minute, name, bucket, key in records]
    return event_id, day + dt.timedelta(hours=received), payload or json.dumps({"Records": records})


def _deliver(spark, folder, *messages):
    spark.createDataFrame(messages, "event_id long, received_at timestamp, payload string").coalesce(1).write.mode("append").parquet(folder)


def _text_of(root, key):
    with open(os.path.join(root, key), encoding="utf-8") as f:
        return f.read()


def test_a_failed_task_leaves_no_named_file(spark, scratch):
    from pyspark.sql import functions as F
    lines = spark.range(50).select(F.concat(F.lit("out/"), F.col("id") % 5).alias("key"), F.col("id").alias("position"),
                                   F.when(F.col("id") == 33, F.raise_error(F.lit("broken"))).otherwise("x").alias("value"))
    with pytest.raises(Exception, match="broken"):
        write_named_files(lines, scratch, [f"out/{i}" for i in range(5)])
    assert not os.path.exists(os.path.join(scratch, "out"))


@pytest.fixture
def store(spark, scratch):
    """A store with five scoring files, two of them with the same base name."""
    contents = {name: ["label,text", f"1,good {i}", "0,bad", "three,fields,here"][: i + 1] for i, name in enumerate(NAMES)}
    lines = [(name, i, line) for name, own in contents.items() for i, line in enumerate(own)]
    root = os.path.join(scratch, "store")
    write_named_files(spark.createDataFrame(lines, "key string, position int, value string"), root)
    return root


def _run(spark, scratch, store):
    places = [os.path.join(scratch, name) for name in ("events", "ledger", "checkpoint")]
    notified.score_notified_stream(spark, places[0], store, *places[1:], max_files_per_trigger=1).awaitTermination()
    return sorted(map(tuple, notified.notified_files(spark, places[1]).collect()))


def test_waiting_times_do_not_depend_on_the_order_of_messages(spark, scratch):
    created, r = "ObjectCreated:Put", random.Random(4)
    messages = [_message(i, i % 50, (r.randrange(9000), created, r.choice("ab"), f"batch/input/{r.choice(['', 'sub/'])}{r.randrange(6)}.csv"),
                         (r.randrange(9000), created, r.choice("ab"), f"batch/output/{r.randrange(6)}.csv.out")) for i in range(120)]
    messages += [_message(i, 60, (0, created, "a", "batch/input/never.csv")) for i in range(20)]  # later deliveries don't count
    messages += [_message(200, 1, payload="{broken"), _message(201, 1, (3, created, "a", "batch/output/x.out"))]
    arrivals, outputs = set(), {}
    for _, _, payload in messages[:120]:
        source, output = json.loads(payload)["Records"]
        arrivals.add((source["s3"]["bucket"]["name"], source["s3"]["object"]["key"], source["eventTime"]))
        outputs.setdefault((output["s3"]["bucket"]["name"], output["s3"]["object"]["key"].split("/")[-1][:-4]), []).append(output["eventTime"])
    want = []
    for bucket, key, time in arrivals:
        scored = min((t for t in outputs.get((bucket, key.split("/")[-1]), []) if t >= time), default=None)
        start, end = (t and dt.datetime.fromisoformat(t[:-1]) for t in (time, scored))
        want.append((bucket, key, start, end, end and (end - start).total_seconds()))
    for run in range(2):
        r.shuffle(messages)
        src, dst, checkpoint = (os.path.join(scratch, f"{name}{run}") for name in ("events", "messages", "checkpoint"))
        for part in (messages[:70], messages[70:]):
            _deliver(spark, src, *part)
            delays.scoring_delays_stream(spark, src, dst, checkpoint, max_files_per_trigger=1).awaitTermination()
        assert sorted(map(tuple, delays.scoring_delays(spark, dst).collect()), key=repr) == sorted(want, key=repr)
        assert [r["event_id"] for r in delays.unusable_messages(spark, dst).collect()] == [200]


def test_live_metrics_equal_the_batch_job_on_shuffled_files(spark, small_tables, scratch):
    from pyspark.sql import functions as F
    logs = spark.read.parquet(os.path.join(small_tables, "job_logs.parquet"))
    src, dst, checkpoint = (os.path.join(scratch, name) for name in ("logs", "state", "checkpoint"))
    logs.repartition(12).write.parquet(src)
    state.training_metrics_stream(spark, src, dst, checkpoint, max_files_per_trigger=5).awaitTermination()
    logs.limit(100).write.mode("append").parquet(src)  # delivered again, long after the others
    state.training_metrics_stream(spark, src, dst, checkpoint).awaitTermination()
    want = R.scrape_metrics(logs).groupBy("run_id", "metric_name").agg(
        F.max("ts"), R.latest_value(), F.min("value"), F.max("value"), F.count("*"))
    assert sorted(map(tuple, state.current_metrics(spark, dst).collect())) == sorted(map(tuple, want.collect()))
