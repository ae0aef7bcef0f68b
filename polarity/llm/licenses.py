"""License scans: MinHash bands retrieve templates, exact containment verifies.

A text is read in overlapping windows of five-word shingles, one width for each
size class of templates, each moved by a quarter of its width.  A window and a
template that share one of ``BANDS`` single MinHash values are compared.  If a
text holds ``CONTAINED`` of a template in one piece, the best window has a
Jaccard similarity of at least 0.2 with it, so that all bands miss in fewer than 1 of
1,000 cases; mostly the similarity is far higher.  Windows without any shingle
of a template can't match and are skipped.

A match counts if at least ``CONTAINED`` of the template's distinct shingles
occur in the window and half a width around it.

Defined results for odd rows: null and empty texts have no licenses.  Rows that
repeat a document are reported each.  Of overlapping matches of one
license the one with the largest share stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarity.llm.perfect_hash import PerfectHash
from polarity.llm.shared import column
from polarity.llm.words import mix64, shingle_hashes, word_blocks
from polarity.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS = 32
CONTAINED = 0.8

#: Public license notices and texts by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer."""),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)

_SEEDS = mix64(np.arange(1, BANDS + 1, dtype=np.uint64))
_MATCH = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("first_word", T.IntegerType()),
    T.StructField("last_word", T.IntegerType()), T.StructField("contained", T.DoubleType())]))


def _minima(shingles: np.ndarray) -> np.ndarray:
    return mix64(shingles[:, None] ^ _SEEDS).min(axis=0)


class TemplateIndex:
    """MinHash values and shingles of license templates."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.templates = templates

    def __getstate__(self):
        return self.templates

    def __setstate__(self, templates):
        self.templates = templates
        self.names = [name for name, _ in templates]
        self.shingles = [np.unique(shingle_hashes(b, SHINGLE_WORDS)[0]) for _, text in templates for b in word_blocks([text.encode()])]
        self.any = PerfectHash(np.unique(np.concatenate(self.shingles)))
        self.bands: dict[int, dict[tuple[int, int], list[int]]] = {}
        for i, own in enumerate(self.shingles):
            width = 1 << (len(own) - 1).bit_length()
            table = self.bands.setdefault(width, {})
            for band in enumerate(_minima(own).tolist()):
                table.setdefault(band, []).append(i)

    def _candidates(self, text: np.ndarray, marked: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Templates that share a band with a window, and the window's bounds."""
        for width, table in self.bands.items():
            step = max(1, width // 4)
            last = marked // step
            starts = np.unique((last[:, None] - np.arange(-(-width // step))).ravel()) * step
            for start in starts[starts > -width].tolist():
                window = text[max(0, start) : start + width]
                if len(window):
                    for i in {i for band in enumerate(_minima(window).tolist()) for i in table.get(band, ())}:
                        yield i, max(0, start - width // 2), start + width + width // 2

    def matches(self, text: np.ndarray, marked: np.ndarray) -> list[dict]:
        """Verified licenses of one text, given its shingles and the places of those that templates have."""
        found = {}
        for i, start, end in self._candidates(text, marked):
            places = start + np.flatnonzero(np.isin(text[start:end], self.shingles[i]))
            share = len(np.unique(text[places])) / len(self.shingles[i])
            if share >= CONTAINED:
                found[self.names[i], int(places[0]), int(places[-1]) + SHINGLE_WORDS - 1] = share
        kept: list[dict] = []
        for (name, first, last), share in sorted(found.items(), key=lambda f: (-f[1], f[0][1] - f[0][2], f[0])):
            if all(k["license"] != name or last < k["first_word"] or k["last_word"] < first for k in kept):
                kept.append({"license": name, "first_word": first, "last_word": last, "contained": share})
        return sorted(kept, key=lambda k: (k["first_word"], k["license"]))

    def scan(self, texts: list[bytes | None]) -> list[list[dict]]:
        out: list[list[dict]] = []
        for block in word_blocks(texts):
            shingles, owner = shingle_hashes(block, SHINGLE_WORDS)
            bounds = np.searchsorted(owner, np.arange(block.n_texts + 1))
            marked = np.flatnonzero(self.any.find(shingles) >= 0)
            results: list[list[dict]] = [[] for _ in range(block.n_texts)]
            for i in np.unique(owner[marked]).tolist():
                own = marked[(marked >= bounds[i]) & (marked < bounds[i + 1])] - bounds[i]
                results[i] = self.matches(shingles[bounds[i] : bounds[i + 1]], own)
            out += results
        return out


def find_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text", templates=TEMPLATES) -> DataFrame:
    """``(id, license, first_word, last_word, contained)``: one row per license found in a text.

    Words are counted from 0; ``contained`` is the share of the template.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))

    @F.pandas_udf(_MATCH)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.scan(list(batch)), dtype=object)

    return docs.select(column(id).alias(id), F.inline(scan(F.encode(column(text), "utf-8"))))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses found in the documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
