"""Jobs over storage notifications and the scoring input files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from polarity.operators import files as FE
from polarity.session import work_dir
from polarity.sources.tables import read_table


def decode_file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring jobs from notifications; unusable messages are written to a report."""
    events = read_table(spark, tables_dir, "file_events")
    out = os.path.join(work_dir(spark, "decode_file_events"), "unusable")
    FE.unusable_notifications(events).write.mode("overwrite").parquet(out)
    return FE.decode_file_events(events)


def reconcile_completed_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each input file of the scoring folder, done when its output exists."""
    inputs = read_table(spark, tables_dir, "batch_lines").select("file_key")
    records = FE.notification_records(read_table(spark, tables_dir, "file_events"))
    return FE.reconcile_inputs(inputs, records)


DECODE_FILE_EVENTS_SQL = r"""
WITH f AS (SELECT event_id, arg_min(payload, (received_at, payload)) AS payload FROM file_events GROUP BY event_id),
  ok AS (SELECT event_id, payload FROM f WHERE payload IS NOT NULL AND json_valid(payload)),
  r AS (SELECT event_id, unnest(range(json_array_length(payload, '$.Records')::BIGINT)) AS pos, payload FROM ok),
  x AS (SELECT event_id, pos::INTEGER AS record_pos,
               json_extract_string(payload, '$.Records[' || pos || '].eventName') AS event_name,
               json_extract_string(payload, '$.Records[' || pos || '].eventTime') AS event_time,
               json_extract_string(payload, '$.Records[' || pos || '].s3.bucket.name') AS bucket,
               url_decode(replace(json_extract_string(payload, '$.Records[' || pos || '].s3.object.key'), '+', ' ')) AS key
        FROM r)
SELECT event_id, record_pos, bucket, 's3://' || bucket || '/' || key AS input_path,
       's3://' || bucket || '/batch/output/' AS output_prefix,
       'Batch-Transform-' || strftime(event_time::TIMESTAMPTZ AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M-%S') AS job_name
FROM x WHERE event_name LIKE 'ObjectCreated%' AND starts_with(key, 'batch/input/') AND NOT ends_with(key, '/')"""

RECONCILE_SQL = r"""
WITH f AS (SELECT event_id, arg_min(payload, (received_at, payload)) AS payload FROM file_events GROUP BY event_id),
  ok AS (SELECT event_id, payload FROM f WHERE payload IS NOT NULL AND json_valid(payload)),
  r AS (SELECT event_id, unnest(range(json_array_length(payload, '$.Records')::BIGINT)) AS pos, payload FROM ok),
  x AS (SELECT json_extract_string(payload, '$.Records[' || pos || '].eventName') AS event_name,
               url_decode(replace(json_extract_string(payload, '$.Records[' || pos || '].s3.object.key'), '+', ' ')) AS key
        FROM r),
  done AS (SELECT DISTINCT 'batch/input/' || regexp_replace(regexp_extract(key, '[^/]*$'), '\.out$', '') AS file_key
           FROM x WHERE event_name LIKE 'ObjectCreated%' AND starts_with(key, 'batch/output/') AND ends_with(key, '.out')),
  i AS (SELECT DISTINCT file_key FROM batch_lines)
SELECT i.file_key, CASE WHEN d.file_key IS NULL THEN 'pending' ELSE 'done' END AS state
FROM i LEFT JOIN done d USING (file_key)"""
