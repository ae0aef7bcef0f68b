"""Operators on documents against plain Python versions.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from polarity.llm import bpe, decontam, langid, licenses, neardup, pii, quality, secrets
from polarity.llm.perfect_hash import PerfectHash
from polarity.llm.shared import cut_lineage, new_folder

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def _prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ta", "ri", "mon", "el", "su"]) for _ in range(r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = _prose(1, 120)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    texts = [base, base, near, _prose(2, 120), None, "", " \n\t", "one two", "one two", "x" * 30_000, "été été été " * 20, _prose(3, 5000)]
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "s", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], DOCS)


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_quality_counts(spark, docs):
    got = quality.judge_quality(docs)
    assert got.columns.count("n_words") == 1
    for row in got.collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert row["kept"] == (not row["base_failed"])  # too few rows for an outlier test


def test_quality_rejects_outliers_only(spark):
    rows = [(i, _prose(i, 100 + i % 50), "en", "s", "") for i in range(250)]
    odd = [(1000 + i, " ".join(w + "###" for w in _prose(i, 100).split()), "en", "s", "") for i in range(20)]
    got = {r["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame(rows + odd, DOCS)).collect()}
    assert {i for i, kept in got.items() if not kept} == {i for i, *_ in odd}


def test_quality_pools_small_sources_without_a_language(spark):
    rows = [(i, _prose(i, 100 + i % 50), None, f"s{i % 25}", "") for i in range(250)]
    odd = [(1000 + i, " ".join(w + "###" for w in _prose(i, 100).split()), None, f"s{i}", "") for i in range(20)]
    got = quality.judge_quality(spark.createDataFrame(rows + odd, DOCS)).collect()
    assert {r["doc_id"] for r in got if not r["kept"]} == {i for i, *_ in odd}
    assert all(r["distance"] is not None for r in got)


@pytest.mark.parametrize("work", [quality.measure_texts, neardup.sketch_texts])
def test_memory_follows_small_blocks_of_texts(work):
    texts = [_prose(seed, 300).encode() for seed in range(1000)]
    work(texts[:2])
    tracemalloc.start()
    work(texts)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 20 << 20


def test_near_duplicates(spark, docs):
    got = Counter((r["doc_id"], r["class_id"]) for r in neardup.near_duplicates(docs).collect())
    expected = {i: i for i in range(12)} | {1: 0, 2: 0, 8: 7}
    assert got == Counter([*expected.items(), (0, 0)])
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_with_repeated_passages(spark):
    rows = []
    for i in range(0, 16, 2):
        text, notice = _prose(500 + i, 500), _prose(900 + i, 100)
        rows += [(i, text), (i + 1, " ".join([text, *[notice] * 20]))]  # Jaccard similarity 0.83
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i in range(16)}


def test_near_duplicates_among_pages_of_one_template(spark):
    template, rows = _prose(7, 300), []
    for i in range(0, 600, 2):
        own = _prose(2000 + i, 46).split()
        again = [*own[:16], *_prose(2001 + i, 30).split()]
        rows += [(i, f"{template} {' '.join(own)}"), (i + 1, f"{template} {' '.join(again)}")]  # 0.82 alike, others 0.75
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i in range(600)}


def test_components_of_long_chains(spark):
    from polarity.llm.graph import connected_components
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    random.Random(1).shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}


def test_contamination(spark, docs):
    passage = _prose(3, 5000).split()[70:90]
    items = [(1, " ".join(passage).upper()), (2, "ONE two"), (3, None), (4, "..."), (5, "été"), (2, "ONE two"), (None, _prose(9, 12))]
    windows = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    found = decontam.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in found.collect():
        words, hit, names = _words(texts[row["doc_id"]]), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names))


def test_close_passages(spark):
    item = _prose(11, 15).split()
    changed, added, left_out = [*item[:7], "other", *item[8:]], [*item[:7], "other", *item[7:]], [*item[:7], *item[8:]]
    half, turned = item[:7], item[::-1]
    texts = [" ".join([*_prose(i, 40).split(), *words, *_prose(i + 50, 40).split()])
             for i, words in enumerate([item, changed, added, left_out, half, turned])]
    docs = spark.createDataFrame([(None if i % 2 else 7, t) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(item)), ("b", "quite another item")], "item_id string, text string")
    found = decontam.contamination(docs, items).collect()
    assert sorted(round(c["share"] * 14) for r in found for c in r["close"]) == [12, 12, 13, 14]
    assert sorted(r["n_hit"] for r in found) == [0, 0, 0, 0, 0, 15]
    assert {r["text"] for r in decontam.drop_contaminated(docs, items).collect()} == set(texts[4:])


def test_short_and_long_words_are_merged_alike():
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    r = random.Random(4)
    for n in [1, 2, 3, 8, 20, 90] * 50:
        word = "".join(r.choices("aeinrst \u00e9\u4e2d", k=n)).encode()  # made up for the test
        assert list(vocabulary.merge_short(word)) == list(vocabulary.merge_long(word))


def test_tokens_equal_the_library_and_decode(spark, docs):
    import tiktoken
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    r = random.Random(5)
    odd = ["".join(r.choice(["ab", " ", "  ", "\n", "'s", "é", "<|endoftext|>", chr(r.randrange(1, 0x3000))]) for _ in range(30)) for _ in range(300)]
    for text, ids in zip(odd, vocabulary.encode(odd)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert vocabulary.decode(ids.tolist()) == text.encode()
    for row in bpe.tokenize(docs).collect():
        assert row["ids"] == library.encode_ordinary(row["text"] or "")


def test_perfect_hash_numbers_keys_from_zero():
    import numpy as np
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64))
    table = PerfectHash(keys)
    assert sorted(table.find(keys)) == list(range(len(keys)))
    assert (table.find(keys + np.uint64(1 << 63)) == -1).all()
    assert table.find(keys[:0]).size == 0 and (PerfectHash(keys[:0]).find(keys) == -1).all()


def test_language_held_out(spark):
    def text(lang, seed):
        r = random.Random(f"{lang}{seed}")
        parts = {"aa": ["the", "ing", "wh"], "bb": ["ung", "sch", "ein"]}[lang]
        return " ".join("".join(r.choice(parts) for _ in range(r.randint(1, 3))) for _ in range(30))
    model = langid.train(spark.createDataFrame([(text(lang, i), lang) for lang in ("aa", "bb") for i in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string"))
    tests = [(text(lang, i), lang) for lang in ("aa", "bb") for i in range(100, 140)] + [(None, "und"), ("12 + 3", "und"), ("", "und")]
    df = spark.createDataFrame(tests, "text string, lang string")
    rows = df.select("lang", langid.predict_language(df["text"], model, spark).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 for r in rows)
    assert langid.train(df.limit(0)) is None


def test_forward_sums_all_segmentations():
    import numpy as np
    pieces = langid.Pieces([b" ", b"a", b"b", b" a", b"ab"])
    data = np.frombuffer(b"ab", np.uint8)
    lengths, edges = pieces.lattice(data, np.array([0]), np.array([2]))
    chances = np.array([[0.1], [0.2], [0.3], [0.15], [0.25]])
    assert langid.forward(lengths, edges, chances)[0, 3, 0] == pytest.approx(0.1 * 0.2 * 0.3 + 0.15 * 0.3 + 0.1 * 0.25)


def test_licenses(spark, docs):
    notice = dict(licenses.TEMPLATES)["BSD-3-Clause"].replace("binary", "compiled")
    rows = [(1, f"{_prose(1, 90)}. {notice}"), (2, _prose(2, 50)), (3, None), (4, "Licensed under CC BY-NC 4.0."), (4, "Licensed under CC BY-NC 4.0.")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["license"]) for r in got) == {(1, "BSD-3-Clause"): 1, (4, "CC-BY-NC-4.0"): 2}
    assert next(r["first_word"] for r in got if r["doc_id"] == 1) == 90


def test_personal_data(spark):
    numbers = ["4539578763621486", "+1 (052) 555-0934", "73.134.250.33", "a.b@mail.example.com", "999.1.1.1", None, ""]  # invented
    df = spark.createDataFrame([(i, n and f"call é {n} now") for i, n in enumerate(numbers)], "doc_id long, text string")
    got = {r["doc_id"]: [s["kind"] for s in r["base"]] for r in pii.find_personal_data(df).collect()}
    assert got == {0: ["card"], 1: ["phone"], 2: ["ip"], 3: ["email"], 4: [], 5: [], 6: []}
    masked = {r["doc_id"]: r["text"] for r in pii.redact(df).collect()}
    assert masked[3] == "call é <EMAIL> now" and masked[4] == "call é 999.1.1.1 now" and masked[5] is None


def test_base_spans_equal_the_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    r = random.Random(5)
    for _ in range(20_000):
        text = "".join(r.choice("ab1_.@ -2é") for _ in range(r.randint(0, 25)))  # invented
        wanted = [("email", m.start(), m.end()) for m in email.finditer(text)]
        wanted += [("ip", m.start(), m.end()) for m in ip.finditer(text) if all(int(part) <= 255 for part in m.group().split("."))]
        assert [s for s in pii.base_spans(text) if s[0] in ("email", "ip")] == wanted


@pytest.mark.parametrize("part", ["a", "1", "字", "a1", "10.0.0.1 ", "a@b.cc ", "a@", "(at)", "0"])
def test_personal_data_takes_linear_time(part):
    text = (part * 300_000)[:300_000] + "@x 1"  # invented
    start = time.process_time()
    pii.candidate_spans(text)
    assert time.process_time() - start < 10


def test_personal_data_is_masked_where_ids_repeat_or_lack(spark):
    texts = ["mail a@b.example", "a longer text, then mail a@b.example", "nothing"]  # invented
    rows = [(id, text) for id in (1, None) for text in texts]
    masked = pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(row["text"] for row in masked) == {t.replace("a@b.example", "<EMAIL>"): 2 for t in texts}


def test_personal_data_adds_lookalikes(spark):
    r = random.Random(3)
    cards = ["".join(r.choice("0123456789") for _ in range(16)) for _ in range(1500)]  # invented, few with right check digits
    df = spark.createDataFrame([(i, f"{_prose(i, 8)} {c} {_prose(i + 1, 8)} 12 {i}") for i, c in enumerate(cards)], "doc_id long, text string")
    rows = pii.find_personal_data(df).collect()
    right = sum(pii.passes_luhn(c) for c in cards)
    assert sum(len(r["base"]) for r in rows) == right
    assert sum(len(r["added"]) for r in rows) > 0.9 * (len(cards) - right)


def test_personal_data_adds_lookalikes_of_rare_kinds(spark):
    r = random.Random(4)
    cards = ["".join(r.choice("0123456789") for _ in range(16)) for _ in range(400)]  # invented
    right = [c for c in cards if pii.passes_luhn(c)][:3]
    cards = [c for c in cards if not pii.passes_luhn(c)][:100] + right
    mails = [(1000 + i, " ".join(f"a{i}@b{k}.example" for k in range(60))) for i in range(2000)]  # invented
    rows = [(i, f"{_prose(i, 8)} {c} {_prose(i + 1, 8)}") for i, c in enumerate(cards)]
    found = pii.find_personal_data(spark.createDataFrame(rows + mails, "doc_id long, text string")).where("doc_id < 1000").collect()
    assert sum(len(row["base"]) for row in found) == 3
    assert sum(len(row["added"]) for row in found) > 80


def test_secret_ledger_scans_only_what_is_new(spark):
    key = "token = '0123456789abcdef0123456789abcdef'"  # invented
    ledger = secrets.create_ledger(spark, new_folder(spark, "test-ledger"))
    first = spark.createDataFrame([("a", key), ("b", key), ("c", None), ("a", "nothing")], "path string, text string")
    found = Counter((r["path"], tuple(s["kind"] for s in r["found"])) for r in secrets.scan_versions(first, ledger).collect())
    assert found == {("a", ("assign", "hex")): 1, ("b", ("assign", "hex")): 1, ("c", ()): 1, ("a", ()): 1}
    count = lambda: spark.read.parquet(ledger).count()
    assert count() == 3 * len(secrets.RULES)
    secrets.scan_versions(first, ledger)
    assert count() == 3 * len(secrets.RULES)
    newer = (secrets.Rule("hex", 2, re.compile("[0-9a-f]{40,}")), *secrets.RULES[:2])
    again = secrets.scan_versions(first, ledger, rules=newer).where("path = 'b'").first()
    assert count() == 3 * len(secrets.RULES) + 3
    assert [s["kind"] for s in again["found"]] == ["assign"]


def test_repeated_blob_is_hashed_by_content(spark):
    row = secrets.scan_versions(spark.createDataFrame([("a", "é")], "path string, text string"),
                                secrets.create_ledger(spark, new_folder(spark, "test-ledger"))).first()
    assert row["blob"] == hashlib.sha256("é".encode()).hexdigest()


def test_links_inside_a_bucket_connect_all_similar_texts():
    import numpy as np
    r = np.random.default_rng(1)
    base = r.integers(0, 2**26, 300).astype(np.int32) * 32 + 5  # hashes of 27 bits over weights of 5
    sets = [np.unique(np.concatenate((np.delete(base, r.choice(300, 10, replace=False)), r.integers(0, 2**26, 10).astype(np.int32) * 32 + 9))) for _ in range(30)]
    sets += [r.integers(0, 2**26, 200).astype(np.int32) * 32 + 3 for _ in range(3)]
    links = neardup.links_among(np.arange(33), sets)
    assert len(links) == 29 and {n for link in links for n in link.values()} == set(range(30))


def test_every_member_of_a_class_can_link_another_text(spark):
    """Text 15 is similar to one member of a class of 30 only, and to none of the two that all are compared with."""
    own = {i: [*range(99), 1000 + i] for i in range(31)}
    own[17] = [*range(90), *range(200, 210)]
    own[15] = [*range(5, 90), *range(200, 210)]
    sets = spark.createDataFrame([(i, [x << 5 | 1 for x in s], len(s)) for i, s in own.items()], "node long, shingles array<int>, weight long")
    briefs = spark.createDataFrame([(i, bytes([i == 15]) * 128) for i in own], "node long, brief binary")
    buckets = spark.createDataFrame([(7, i) for i in own], "key long, node long")
    got = {r["node"]: r["component"] for r in neardup._classes(buckets, briefs, sets).collect()}
    assert got == dict.fromkeys(own, 0)


def test_large_classes_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BUCKET_TEXTS", 4)
    texts = [(1, i, 0) for i in range(30)] + [(1, 100 + i, 100 + i // 2) for i in range(9)]
    met = {}
    for part, node, component in neardup._parts(spark.createDataFrame(texts, "key long, node long, component long")).collect():
        met.setdefault(part, []).append((node, component))
    pairs = {frozenset((a, b)) for part in met.values() for a, x in part for b, y in part if x != y}
    assert pairs == {frozenset((a, b)) for _, a, x in texts for _, b, y in texts if x != y}
    assert max(map(len, met.values())) < 30


def test_python_gets_few_texts_at_once(spark):
    """Thousands of whole documents in one batch would take hundreds of MB in each task."""
    @F.pandas_udf("int")
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    sizes = cut_lineage(spark.range(0, 5000, 1, 1).select(batch(F.col("id").cast("string")).alias("size")))
    assert sizes.agg(F.max("size")).first()[0] <= 1000 and spark.conf.get(setting) == before
