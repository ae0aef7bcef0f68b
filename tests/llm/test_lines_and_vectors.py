"""Line deduplication, vector codes and hard negatives against plain Python versions.  All rows are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from polarity.llm import hardnegatives, linededup, vectorcodes

VECTORS = "vec_id long, embedding array<float>, label int, code string, id string"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def _plain_lines(rows):
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(_key(line)) >= 10:
                first[_key(line)] = min(first.get(_key(line), i), i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if i is None or first.get(_key(line), i) >= i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_repeated_lines_go_from_all_but_the_first_document(spark):
    r = random.Random(5)
    lines = [f"{'Line' if i % 2 else 'line'} number {i % 90} of the textÉ" for i in range(180)]
    lines += ["short", "", " \t ", "  padded line here\t", "PADDED LINE HERE", "é" * 9, "é" * 10, "É" * 10]
    rows = [(i, "\n".join(r.choices(lines, k=r.randint(0, 200)))) for i in r.sample(range(-50, 500), 60)]
    rows += [(900, None), (901, ""), (902, "\n\n"), (None, "line number 3 of the textÉ"), (903, "a very common line\n" * 500)]
    rows += [(904, "a very common line\nown line of 904"), (904, "a very common line\nother text under one id"), rows[0]]
    docs = spark.createDataFrame([(*row, "clash", 7) for row in rows], "doc_id long, text string, id string, version int")
    got = linededup.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "id", "version", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=repr) == _plain_lines(rows)
    assert linededup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_bitmaps_skip_runs_of_kept_lines(spark):
    text = "\n".join([f"only here {i}" for i in range(1000)] + ["in both documents"] + [f"only here {i}" for i in range(1000, 1100)])
    docs = spark.createDataFrame([(1, "in both documents"), (2, text)], "doc_id long, text string")
    row, = linededup.keep_bitmaps(docs).collect()
    assert (row["id"], row["n_dropped"], [tuple(w) for w in row["bitmap"]]) == (2, 1, [(15, ~(1 << 40))])


def test_no_python_on_the_way_to_repeated_lines(spark, capsys):
    docs = spark.createDataFrame([(1, "some line of text"), (2, "some line of text")], "doc_id long, text string")
    linededup.keep_bitmaps(docs).explain()
    assert not {"Python", "Arrow", "Pandas"} & set(capsys.readouterr().out.replace("Eval", " ").split())


def _vectors(n, width, seed=3):
    r = random.Random(seed)
    rows = [(i, [r.gauss(i % 4, 0.4) if k % 3 else r.random() for k in range(width)], i % 4) for i in r.sample(range(3 * n), n)]
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in rows]
    odd = [(9001, None, 1), (9002, [None] + [0.0] * (width - 1), 1), (9003, [math.nan] * width, 1), (9004, [-math.inf] * width, 2)]
    return rows, odd


def _plain_codes(rows, scale, parts, entries, rounds):
    rows = sorted((i, [math.floor(scale * x) for x in v]) for i, v, _ in rows)
    d = -(-len(rows[0][1]) // parts)
    cut = {i: [(v + [0] * parts * d)[p * d:(p + 1) * d] for p in range(parts)] for i, v in rows}
    books = [[cut[i][p] for i, _ in rows[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((x - y) ** 2 for x, y in zip(cut[i][p], entry)), k) for k, entry in enumerate(books[p]))
                    for p in range(parts)] for i in cut}

    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if codes[i][p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in c), sum(e for e, _ in c)) for i, c in assign().items()}, digest


@pytest.mark.parametrize("width", [8, 24, 37])
def test_vector_codes_equal_plain_arithmetic(spark, width):
    rows, odd = _vectors(150, width)
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows + odd], VECTORS)
    coded, fitted = vectorcodes.compress_vectors(table, "vec_id", "embedding", "label")
    codes, digest = _plain_codes(rows, 4096, 8, 16, 6)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == codes
    assert fitted.digest() == digest


def test_vector_codes_of_odd_tables(spark):
    few = [(1, [0.5] * 8, None), (2, [1e30] + [0.5] * 7, 1), (2, [1e30] + [0.5] * 7, 1), (3, [0.5] * 5, 1), (4, [], 1), (None, [-1e12] * 8, 1)]
    table = spark.createDataFrame([(*row, "", "") for row in few], VECTORS)
    got = [tuple(r) for r in vectorcodes.compress_vectors(table)[0].collect()]
    assert {i for i, code, _ in got if code is None} == {3, 4} and len(got) == 6
    assert dict((i, e) for i, _, e in got)[1] == 0
    assert vectorcodes.compress_vectors(table.limit(0))[0].count() == 0


def test_transform_keeps_scaled_distances():
    r = np.random.default_rng(1)
    a, b = r.integers(-4096, 4096, (2, 50, 13))
    assert (((vectorcodes.walsh_hadamard(a) - vectorcodes.walsh_hadamard(b)) ** 2).sum(1) == 16 * ((a - b) ** 2).sum(1)).all()
    assert vectorcodes.sequency_order(8).tolist() == [0, 4, 6, 2, 3, 7, 5, 1]


def _plain_negatives(rows):
    rows = [(i, np.array([math.floor(256 * x) for x in v], object), label) for i, v, label in rows]
    out = []
    for anchor, own, label in rows:
        if anchor % 10 == 0:
            scored = sorted((-int(own @ v), i, other) for i, v, other in rows if i != anchor)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                negatives = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:3]
                out += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(negatives)]
    return sorted(out)


@pytest.mark.parametrize("width", [1, 16])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, width):
    rows, odd = _vectors(500, width)
    rows += [(20_000 + i, v, (label + 1) % 4) for i, v, label in rows[:100]]  # equal scores
    odd += [(9010, [0.5] * width, None)]
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows + odd], VECTORS)
    monkeypatch.setattr(hardnegatives, "ANCHOR_BYTES", 8 * width * 40)  # several blocks of anchors
    got = hardnegatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _plain_negatives(rows)
    assert hardnegatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_cells_are_left_out_once_results_are_certain():
    r = np.random.default_rng(2)
    centres = r.integers(-3000, 3000, (16, 8))
    vectors = (centres[r.integers(0, 16, 20_000)] + r.integers(-20, 20, (20_000, 8))).astype(np.int64)
    index = hardnegatives.CellIndex(np.arange(20_000), np.zeros(20_000, int), vectors, hardnegatives.fit_half_codebooks(vectors[:4096]))
    best, seen = hardnegatives.Best(5), 0
    for rows, scores, bound in index.visit(vectors[0]):
        best.add(scores, index.ids[rows])
        seen += len(rows)
        if best.settled(bound):
            break
    scores = vectors @ vectors[0]
    assert best.ids.tolist() == np.lexsort((np.arange(20_000), -scores))[:5].tolist()
    assert seen < 6000
