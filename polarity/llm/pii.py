"""Personal data: candidate spans judged by gradient-boosted trees.

Base rules for e-mail addresses, IP addresses, card numbers and phone numbers
always hold.  High-recall generators propose further spans that look alike but
fail a rule, such as a card number with a wrong check digit or a phone number
without its plus sign.

No spans are labelled by hand, so the trees learn from the base spans: they
estimate from format and context, without the checks that define the rules,
how likely a candidate is to be a base span.  Among true personal data a known
share passes the rules; dividing by that share, estimated on base spans that
were held out, turns the estimate into the probability of personal data
(Elkan and Noto's correction for positive and unlabelled examples).  Spans
above ``THRESHOLD`` are added; of overlapping ones the likeliest stays.

The trees are fitted on at most about ``TRAINING_SPANS`` spans, chosen by hash
from each kind's base spans and lookalikes alike, so that rare kinds are learned
in large tables too.  Weights restore the proportions within a kind.

Defined results for odd rows: a null or empty text has no spans.  With fewer
than ``LEAST_EXAMPLES`` base spans, or only base spans, nothing is added.  Ids may be
null or repeated: every row has the spans of its own text.

All searches take time in proportion to the text, however long its words are:
addresses are found from their ``@`` outwards, not by trying every letter.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarity.llm.shared import column, cut_lineage, join_small
from polarity.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TRAINING_SPANS = 20_000
LEAST_EXAMPLES = 50
THRESHOLD = 0.5

BASE = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
WIDER = {
    "ip": re.compile(r"[0-9]{1,3}(?:[.,][0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9](?:[ .-]?[0-9]){12,18}"),
    "phone": re.compile(r"[+(]?[0-9](?:[ ().\-/]{0,2}[0-9]){6,14}"),
}
#: An address: what is left of its sign (read backwards), the sign, and what is right of it.
ADDRESS = tuple(map(re.compile, (r"[A-Za-z0-9._%+-]+", "@", r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")))
WIDER_ADDRESS = tuple(map(re.compile, (r" ?[^\s@<>]+", r"@|\(at\)|\[at\]", r" ?[^\s@<>]+")))
CUES = re.compile(r"(?i)mail|tel|phone|call|fax|card|visa|konto|carte|tarjeta|address|addr|host|server")

_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
_CANDIDATE = T.StructType([*_SPAN.fields, T.StructField("base", T.BooleanType()), T.StructField("features", T.ArrayType(T.DoubleType()))])


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    digits = "".join(c for c in found if "0" <= c <= "9")
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found.split(".")))
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _addresses(text: str, backwards: str, pattern: tuple) -> Iterator[tuple[int, int]]:
    """Places of addresses, leftmost first and without overlaps."""
    left, sign, right = pattern
    end = 0
    for at in sign.finditer(text):
        if at.start() >= end:
            before = left.match(backwards, len(text) - at.start(), len(text) - end)
            after = right.match(text, at.end())
            if before and after:
                end = after.end()
                yield len(text) - before.end(), end


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the base rules, by kind and start."""
    spans = [("email", *place) for place in _addresses(text, text[::-1], ADDRESS)] if "@" in text else []
    if re.search("[0-9]", text):
        spans += [(kind, m.start(), m.end()) for kind in BASE for m in BASE[kind].finditer(text) if _holds(kind, m.group())]
    return spans


def _overlaps(places: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether a span overlaps one of ``places``, which are sorted and don't overlap each other."""
    following = bisect_left(places, (end,))
    return following > 0 and places[following - 1][1] > start


def _merged(places: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(places):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Format and context of a span, without what the base rules check."""
    found = text[start:end].lstrip("+")
    groups = re.findall("[0-9]+", found) or [""]
    before, after = text[max(0, start - 30) : start], text[end : end + 1]
    return [
        *(float(kind == k) for k in KINDS), len(found), sum(map(len, groups)), len(groups),
        max(map(len, groups)), min(map(len, groups)), len(groups[0]), len(groups[-1]),
        *(found.count(c) for c in " -./(,@"), sum(c.isalpha() for c in found),
        float(before[-1:].isalnum()), float(before[-1:] in ("", " ", "\n")), float(after.isalnum()), float(after in ("", " ", "\n", ".", ",")),
        float(CUES.search(before) is not None), sum("0" <= c <= "9" for c in before),
    ]


def candidate_spans(text: str) -> list[tuple]:
    """Base spans and lookalikes that don't overlap them, with their features."""
    base = base_spans(text)
    taken = _merged((start, end) for _, start, end in base)
    wider: list[tuple[str, int, int]] = []
    if WIDER_ADDRESS[1].search(text):
        wider += [("email", *place) for place in _addresses(text, text[::-1], WIDER_ADDRESS)]
    if re.search("[0-9]", text):
        wider += [(kind, m.start(), m.end()) for kind in WIDER for m in WIDER[kind].finditer(text)]
    spans = [(*span, True) for span in base] + [(*span, False) for span in wider if not _overlaps(taken, *span[1:])]
    return [(kind, start, end, known, _features(kind, text, start, end)) for kind, start, end, known in spans]


@F.pandas_udf(T.ArrayType(_CANDIDATE))
def _candidates(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([[dict(zip(_CANDIDATE.names, c)) for c in candidate_spans(text or "")] for text in batch], dtype=object)


@F.pandas_udf(T.ArrayType(_SPAN))
def _without_overlaps(spans: pd.Series) -> pd.Series:
    """Of spans that overlap keep the likeliest, then the longest."""
    out = []
    for found in spans:
        kept: list[dict] = []
        places: list[tuple[int, int]] = []
        for s in sorted(found, key=lambda s: (-s["probability"], s["start"] - s["end"], s["start"], s["kind"])):
            if not _overlaps(places, s["start"], s["end"]):
                insort(places, (s["start"], s["end"]))
                kept.append({name: s[name] for name in _SPAN.names})
        out.append(sorted(kept, key=lambda s: s["start"]))
    return pd.Series(out, dtype=object)


def _fit(spans: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Trees, and for each kind the mean estimate of all base spans that they were not fitted on.

    If they were fitted on all base spans of a kind, its mean is taken over these.
    """
    counts = {(row["kind"], row["base"]): row["count"] for row in spans.groupBy("kind", "base").count().collect()}
    n_base = sum(n for (_, base), n in counts.items() if base)
    if n_base < LEAST_EXAMPLES or n_base == sum(counts.values()):
        return None
    shares = {group: min(1.0, TRAINING_SPANS / len(counts) / n) for group, n in counts.items()}
    total = lambda kind, share: sum(n * share.get(group, 1) for group, n in counts.items() if group[0] == kind)
    weights = {group: total(group[0], shares) / total(group[0], {}) / share for group, share in shares.items()}
    by_group = lambda values: F.coalesce(*[
        F.when((F.col("kind") == kind) & (F.col("base") == base), F.lit(value)) for (kind, base), value in values.items()])
    chance = F.pmod(F.xxhash64("key", "kind", "start"), F.lit(1_000_000)) / 1_000_000
    fitted = chance < 0.75 * by_group(shares)
    sample = cut_lineage(spans.where(fitted).select(
        F.col("base").cast("double").alias("label"), array_to_vector("features").alias("features"), by_group(weights).alias("weight")))
    if sample.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="weight").fit(sample)
    known = spans.where("base").select("kind", fitted.alias("fitted"), array_to_vector("features").alias("features"))
    estimate = vector_to_array("probability")[1]
    rates = model.transform(known).groupBy("kind").agg(
        F.coalesce(F.avg(F.when(~F.col("fitted"), estimate)), F.avg(estimate)).alias("rate")).collect()
    return model, {row["kind"]: row["rate"] for row in rates}


def _row_key(id: Column, text: Column) -> Column:
    """Equal for rows with the same id and text only, so that these may share their spans."""
    return F.struct(F.xxhash64(id, text).alias("row"), F.hash(text).alias("text"))


def _find(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``(id, key, base, added)`` for each row of ``docs``."""
    found = cut_lineage(docs.select(
        column(id).alias("id"), _row_key(column(id), column(text)).alias("key"), _candidates(column(text)).alias("candidates")))
    spans = found.select("key", F.inline("candidates"))
    plain = lambda c: F.struct(*[c[name].alias(name) for name in _SPAN.names])
    rows = found.select("id", "key", F.transform(F.filter("candidates", lambda c: c["base"]), plain).alias("base"))
    fitted = _fit(spans)
    if fitted is None:
        return rows.withColumn("added", F.slice("base", 1, 0))
    model, rates = fitted
    rate = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])[F.col("kind")] if rates else F.lit(None)
    judged = model.transform(spans.where("not base").withColumn("features", array_to_vector("features")))
    judged = judged.withColumn("probability", vector_to_array("probability")[1] / rate).where(F.col("probability") >= THRESHOLD)
    added = judged.groupBy("key").agg(F.collect_set(F.struct(*_SPAN.names, "probability")).alias("spans"))
    added = added.select("key", _without_overlaps("spans").alias("added"))
    return rows.join(added, "key", "left").withColumn("added", F.coalesce("added", F.slice("base", 1, 0)))


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, base, added)`` for each row of ``docs``: arrays of ``(kind, start, end)`` in code points."""
    return _find(docs, id, text).select(F.col("id").alias(id), "base", "added")


@F.pandas_udf(T.StringType())
def _mask(text: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for whole, found in zip(text, spans):
        parts, at = [], 0
        for s in sorted(found if found is not None else [], key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= at:
                parts += [whole[at : s["start"]], f"<{s['kind'].upper()}>"]
            at = max(at, s["end"])
        out.append(whole if whole is None else "".join(parts) + whole[at:])
    return pd.Series(out, dtype=object)


def redact(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by the name of its kind, such as ``<EMAIL>``."""
    found = _find(docs, id, text).select("key", F.concat("base", "added").alias("spans"))
    found = found.where(F.size("spans") > 0).groupBy("key").agg(F.first("spans").alias("spans"))
    rows = docs.select(_row_key(column(id), column(text)).alias("key"), F.struct(*[column(c) for c in docs.columns]).alias("row"))
    whole = F.col("row").getField(text)
    masked = F.when(F.col("spans").isNull(), whole).otherwise(_mask(whole, F.col("spans")))
    return join_small(rows, found, "key", "left").select(
        *[(masked if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns])


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and all spans of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    place = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        F.array_position(place, s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS], F.sha2(written("base"), 256).alias("base_sha256"),
                        written(ordered).alias("spans"))
