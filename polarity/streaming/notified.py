"""Score the files that storage notifications announce, then archive the inputs.

A micro-batch goes through three steps, each safe to repeat:

1. score its new files and move the outputs to their final names,
2. write the finished files to a ledger, in one atomic folder,
3. move finished inputs out of the input folder.

After a restart the ledger tells which steps are left.  An input therefore only
leaves once its own output is complete, and a file in the ledger is never scored
again, however often it is announced.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from polarity.operators import files as FE
from polarity.operators import scoring as S
from polarity.sources.csv_io import read_scoring_files
from polarity.sources.ledger import latest_rows, read_batches, write_batch
from polarity.sources.named_files import MOVES_AT_ONCE, Store
from polarity.streaming.delays import notification_stream

FINISHED_SCHEMA = "file_key string, scored long, errors long, clears boolean"
CLEARED_SCHEMA = "file_key string"


def _new_keys(announced: DataFrame, store: Store, ledger: str, batch_id: int) -> list[str]:
    """Announced files that exist and that no earlier micro-batch has finished: at most those of one micro-batch."""
    finished = read_batches(announced.sparkSession, os.path.join(ledger, "finished"), FINISHED_SCHEMA, before=batch_id)
    rows = announced.select(F.col("key").alias("file_key")).distinct().join(finished, "file_key", "left_anti").collect()
    return [row["file_key"] for row in rows if store.exists(row["file_key"])]


def score_files(spark: SparkSession, store: Store, keys: list[str], model: S.HashedTokenScorer, ledger: str, batch_id: int) -> None:
    """Write the scores and error lines of some files, and then their entry in the ledger."""
    files = spark.createDataFrame([(key,) for key in keys], "file_key string")
    lines = files.withColumn("line_no", F.lit(None).cast("int")).withColumn("line", F.lit(None).cast("string")).where("false")
    if keys:
        lines = read_scoring_files(spark, [store.path_to_read(key) for key in keys], store.root)
    S.write_predictions(S.score_lines(lines, model), store.root, files)
    write_batch(S.line_errors(lines), os.path.join(ledger, "errors"), batch_id)
    parsed = S.scorable_lines(lines)
    counts = parsed.groupBy("file_key").agg(
        F.count_if("ok").alias("scored"), F.count_if(~F.col("ok") & ~F.col("is_header")).alias("errors"))
    directly_inside = F.col("file_key").startswith(S.INPUT_PREFIX) & ~F.substr("file_key", F.lit(len(S.INPUT_PREFIX) + 1)).contains("/")
    finished = files.join(counts, "file_key", "left").fillna(0).withColumn("clears", directly_inside)
    write_batch(finished, os.path.join(ledger, "finished"), batch_id)


def archive_inputs(spark: SparkSession, store: Store, archive_prefix: str, ledger: str, batch_id: int) -> None:
    """Move the finished inputs of a micro-batch that lie directly in the input folder below ``archive_prefix``."""
    finished = read_batches(spark, os.path.join(ledger, "finished"), FINISHED_SCHEMA).where(F.col("batch_id") == batch_id)
    keys = [row["file_key"] for row in finished.where("clears").collect()]

    def archive(key: str) -> None:
        if store.exists(key):
            store.move(key, f"{archive_prefix}{key}")

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(archive, keys))
    write_batch(spark.createDataFrame([(key,) for key in keys], CLEARED_SCHEMA), os.path.join(ledger, "cleared"), batch_id)


def score_notified_stream(spark: SparkSession, events: str, root: str, ledger: str, checkpoint: str,
                          model: S.HashedTokenScorer | None = None, archive_prefix: str | None = "archive/",
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Score each file under ``root`` that the notifications in ``events`` announce, once.

    Outputs go to ``root`` by the names that ``operators.scoring.output_key`` gives.
    Without ``archive_prefix`` all inputs stay.  ``notified_files`` reads the result,
    ``ledger`` also holds error lines and unusable messages."""
    model = model or S.HashedTokenScorer()

    def each(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        store = Store(session, root)
        parsed = FE.with_parsed(changed).persist()
        # A replay, too, has to read all of ``changed``, or its state is not saved.
        problems = parsed.where("problem is not null").select("event_id", "received_at", "problem")
        write_batch(problems, os.path.join(ledger, "unusable"), batch_id)
        if not Store(session, ledger).exists(f"finished/batch_id={batch_id}/_SUCCESS"):
            keys = _new_keys(FE.created_inputs(FE.flatten_records(parsed)), store, ledger, batch_id)
            score_files(session, store, keys, model, ledger, batch_id)
        parsed.unpersist()
        if archive_prefix:
            archive_inputs(session, store, archive_prefix, ledger, batch_id)

    writer = notification_stream(spark, events, max_files_per_trigger).writeStream.outputMode("update").foreachBatch(each)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def notified_files(spark: SparkSession, ledger: str) -> DataFrame:
    """``file_key, scored, errors, cleared`` for every announced file that was scored."""
    finished = latest_rows(spark, os.path.join(ledger, "finished"), FINISHED_SCHEMA, ["file_key"])
    cleared = read_batches(spark, os.path.join(ledger, "cleared"), CLEARED_SCHEMA).select("file_key").distinct()
    return finished.join(cleared.withColumn("cleared", F.lit(True)), "file_key", "left").select(
        "file_key", "scored", "errors", F.coalesce("cleared", F.lit(False)).alias("cleared"))
