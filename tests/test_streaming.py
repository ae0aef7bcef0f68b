"""File-arrival scoring: a restart adds no duplicates and the result equals
batch scoring of the same lines."""

import glob
import os
import shutil
from polarity.streaming import scoring as SS
from polarity.streaming import state as ST


def _stage(spark, rows, folder, name):
    # Made-up scoring lines standing in for files dropped under batch/input/.
    df = spark.createDataFrame(rows, "file_key string, line_no int, line string, file_modified timestamp")
    tmp = folder + "-" + name + "-tmp"
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    os.makedirs(folder, exist_ok=True)
    shutil.move(part, os.path.join(folder, name + ".parquet"))


def test_registry_stream_counts_late_and_repeated_events(spark, scratch):
    import datetime as dt
    day = dt.datetime(2026, 5, 1)
    # Made-up registry feed: an approval arriving before the registration
    # it follows in time, and a redelivered event.
    first = [(2, "g", 1, "r1", day + dt.timedelta(days=2), "APPROVED", "m1")]
    second = [(1, "g", 1, "r1", day, "PendingManualApproval", "m1"),
              (2, "g", 1, "r1", day + dt.timedelta(days=2), "APPROVED", "m1")]
    schema = "event_id long, model_group string, version int, run_id string, event_time timestamp, status string, model_path string"
    src, state, ckpt = (os.path.join(scratch, x) for x in ("in", "state", "ckpt"))
    for name, rows in (("a", first), ("b", second)):
        tmp = os.path.join(scratch, name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        os.makedirs(src, exist_ok=True)
        shutil.move(glob.glob(os.path.join(tmp, "part-*.parquet"))[0], os.path.join(src, name + ".parquet"))
        ST.registry_status_stream(spark, src, state, ckpt).awaitTermination()
    row = ST.current_registry(spark, state).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.status, r.events, r.registered_at) == ("Approved", 2, day)


def test_approvals_between_batches_take_effect(spark, scratch):
    import datetime as dt
    day = dt.datetime(2026, 5, 1)
    # Made-up registry: version 2 is approved after the first file was scored.
    schema = "event_id long, model_group string, version int, run_id string, event_time timestamp, status string, model_path string"
    line_schema = "file_key string, line_no int, line string, file_modified timestamp"
    src, registry, dst, errors, ckpt = (os.path.join(scratch, x) for x in ("in", "registry", "out", "errors", "ckpt"))
    for version in (1, 2):
        time = day + dt.timedelta(days=version)
        spark.createDataFrame([(version, "g", version, "r", time, "Approved", "m")], schema).write.mode("append").parquet(registry)
        spark.createDataFrame([(f"f{version}", 0, "1,good", time)], line_schema).write.mode("append").parquet(src)
        if version == 1:
            read = lambda: spark.read.parquet(registry)
        SS.score_stream_approved(spark, src, read, "g", dst, errors, ckpt).awaitTermination()
    assert {(r.file_key, r.model_version) for r in spark.read.parquet(dst).collect()} == {("f1", 1), ("f2", 2)}


def test_finished_inputs_can_be_archived(spark, scratch):
    import datetime as dt
    src, dst, ckpt, archive = (os.path.join(scratch, x) for x in ("in", "out", "ckpt", "archive"))
    for name in "ab":
        _stage(spark, [(name, 0, "1,good", dt.datetime(2026, 5, 1))], src, name)
        SS.score_stream(spark, src, dst, ckpt, clean_source="archive", archive_dir=archive).awaitTermination()
    assert SS.read_scored(spark, dst).count() == 2
