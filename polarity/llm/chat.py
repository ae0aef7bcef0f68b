"""Chat formatting with one training example per assistant turn.

Turns are written as ``<|im_start|>role\\ntext<|im_end|>\\n``.  Control strings
inside roles and texts are escaped reversibly: ``<|`` becomes ``<~|``, and each
further ``~`` in between gets one more.

Every assistant turn is an example of its own: all text up to it is context
and only its reply is trained on.  Writing each example out repeats the context,
which grows with the square of a conversation's length.  ``prefix_examples``
therefore returns each turn's text once, with its place in the conversation;
example k is the conversation up to the end of reply k, and its loss mask is
``loss_start .. loss_end``.  ``write_out`` makes the full texts of all or of chosen
examples, and ``read_back`` gets turns and trained texts out of these again.

Defined results for odd rows: a null text or role is empty; turns with equal
numbers are ordered by role and text; repeated rows are repeated turns; null
turn numbers come first.  Turns after the last reply belong to no example.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
REPLY_ROLE = "assistant"
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)

DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless; ``unescape`` restores them."""
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: str) -> str:
    return re.sub(r"<~(~*)\|", r"<\1|", text)


def _escape_role(role: Column) -> Column:
    """As ``escape``; a line break, which ends the role, becomes ``<n``."""
    return F.replace(F.regexp_replace(role, r"<(~*)([|n])", r"<~$1$2"), F.lit("\n"), F.lit("<n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"<~(~*)([|n])", r"<\1\2", role.replace("<n", "\n"))


def prefix_examples(turns: DataFrame) -> DataFrame:
    """One row per turn of ``turns(conv_id, turn, role, text)``.

    ``position`` counts turns from 1; ``written`` is the turn in the template
    and ``start`` its place in the conversation, in code points.  Assistant
    turns have the number of their ``example``, ``loss_start`` and ``loss_end``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head, body = F.concat(F.lit(START), _escape_role(role), F.lit("\n")), escape(text)
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    reply = role == REPLY_ROLE
    placed = turns.select(
        "conv_id", F.row_number().over(order).alias("position"), F.concat(head, body, F.lit(END + "\n")).alias("written"),
        F.length(head).alias("head"), F.length(body).alias("body"), reply.alias("reply"),
        F.sum(F.length(head) + F.length(body) + F.lit(len(END) + 1)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
        F.sum(reply.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("replies"))
    loss_start = F.col("end") - F.length("written") + F.col("head")
    return placed.select(
        "conv_id", "position", "written", (F.col("end") - F.length("written")).alias("start"),
        F.when(F.col("reply"), F.col("replies")).alias("example"), F.when(F.col("reply"), loss_start).alias("loss_start"),
        F.when(F.col("reply"), loss_start + F.col("body")).alias("loss_end"))


def write_out(examples: DataFrame, chosen: DataFrame | None = None, unanswered: bool = False) -> DataFrame:
    """Full texts ``(conv_id, example, text, loss_start, loss_end)`` of examples.

    ``chosen(conv_id, example)`` limits them; the texts of all examples of a
    conversation are as long as its length times half its replies.  With
    ``unanswered``, a conversation that doesn't end with a reply has one more row:
    its whole text, without a number and a loss mask.
    """
    ends = examples.where("example is not null")
    if unanswered:
        following = F.lead("position").over(Window.partitionBy("conv_id").orderBy("position"))
        ends = examples.withColumn("following", following).where("example is not null or following is null")
    ends = ends.select(F.col("conv_id").alias("of"), F.col("position").alias("last"), "example", "loss_start", "loss_end")
    if chosen is not None:
        ends = ends.join(chosen.withColumnRenamed("conv_id", "of"), ["of", "example"], "left_semi")
    pieces = examples.select("conv_id", "position", "written").join(
        ends, (F.col("conv_id").eqNullSafe(F.col("of"))) & (F.col("position") <= F.col("last")))
    grouped = pieces.groupBy("conv_id", "example", "loss_start", "loss_end").agg(
        F.array_sort(F.collect_list(F.struct("position", "written"))).alias("pieces"))
    return grouped.select("conv_id", "example", F.array_join("pieces.written", "").alias("text"), "loss_start", "loss_end")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations whose examples arrive in order; the last one holds all turns."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    current, longest, loss, loss_chars, done = None, None, None, 0, []

    def finish() -> None:
        turns, n = hashlib.sha256(), 0
        for n, turn in enumerate(_TURN.finditer(longest), 1):
            turns.update(f"{_unescape_role(turn[1])}\n{unescape(turn[2])}\n".encode())
        done.append(dict(zip(schema.names, (current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), len(longest)))))

    for batch in batches:
        for row in zip(*batch.columns):
            conv_id, text, loss_start, loss_end = (value.as_py() for value in row)
            if longest is None or conv_id != current:
                if longest is not None:
                    finish()
                current, loss, loss_chars = conv_id, hashlib.sha256(), 0
            longest = text
            if loss_start is not None:
                trained = unescape(text[loss_start:loss_end])
                loss.update(trained.encode())
                loss_chars += len(trained)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
            done.clear()
    if longest is not None:
        finish()
        yield pa.RecordBatch.from_pylist(done, schema)


def read_back(examples: DataFrame) -> DataFrame:
    """Turns and trained texts of each conversation, parsed from its written examples, as digests."""
    texts = write_out(examples, unanswered=True)
    ordered = texts.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("example"))
    return ordered.select("conv_id", "text", "loss_start", "loss_end").mapInArrow(_digest, DIGESTS)
