"""Licences of the files of a source tree.

A passage of a text (neighbouring lines that mostly use words of licence notices) is compared with
licence templates by the cosine of sparse TF-IDF vectors; a word weighs more the fewer texts
have it. A text that is a full licence is compared as a whole with the full texts of known licences, since
licences mention each other. A licence file covers its directory: a file without a notice of its own takes the
licence of the nearest directory above it that has one, found by joining paths.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.llm.wordhash import Words, blocks, utf8
from loghaven.operators.graph import checkpoint
from loghaven.operators.joins import splittable_join



def _gnu(kind: str, version: str) -> list[str]:
    """The notices of a GNU licence; they differ only in its name and version."""
    return [f"Licensed under the GNU {kind} Public License, version {version}.",
            f"This work is licensed under the GNU {kind} Public License, version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the "
            f"Free Software Foundation, either version {version} of the License, or (at your option) any later version."]


#: Notices of common licences, by SPDX id: the short statement, and the header or grant.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
                   "either express or implied. See the License for the specific language governing permissions and limitations under the License."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the "
            "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met. "
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"],
    "GPL-2.0": _gnu("General", "2"),
    "GPL-3.0": _gnu("General", "3"),
    "LGPL-2.0": _gnu("Library General", "2"),
    "LGPL-2.1": _gnu("Lesser General", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under the Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."],
}
#: Full texts of licences, one file each, named by SPDX id.
TEXTS_FOLDER = os.path.join(os.path.dirname(os.path.abspath(__file__)), "licence_texts")
#: Names of files whose licence covers their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
#: Word counts that a task holds before it passes them on.
HELD = 1 << 20
#: Punctuation reads as space, so "License," and "License" are one word; line ends stay.
_PLAIN = np.array([b if b > 127 or chr(b).isalnum() or b == 10 else 32 for b in range(256)], dtype=np.uint8)


def licence_texts() -> dict[str, str]:
    """The full texts of :data:`TEXTS_FOLDER` by SPDX id. AGPL-3.0 is GPL-3.0 under its own name, which is
    nearer to it than any other text is."""
    texts = {}
    for name in sorted(os.listdir(TEXTS_FOLDER)):
        with open(os.path.join(TEXTS_FOLDER, name), encoding="utf-8") as file:
            texts[name.removesuffix(".txt")] = file.read()
    texts["AGPL-3.0"] = re.sub("(?i)gnu general", "GNU Affero General", texts["GPL-3.0"])
    return texts


def _lines(column) -> tuple[Words, np.ndarray]:
    """The plain words of each line, and the text that each line belongs to."""
    data, offsets = utf8(column)
    data = _PLAIN[data]
    starts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    starts = starts[starts <= len(data)]
    starts = np.append(starts[starts < len(data)], len(data))
    lines = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data))
    return Words(lines, lower=True), np.searchsorted(offsets, starts[:-1], side="right") - 1


def _vocabulary(templates: dict[str, list[str]]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Sorted word hashes, the licence of each template, and the word counts of each template."""
    words, _ = _lines(pa.array([t.replace("\n", " ") for texts in templates.values() for t in texts]))
    terms = np.unique(words.hash)
    names = [name for name, texts in templates.items() for _ in texts]
    counts = np.zeros((len(names), len(terms)))
    np.add.at(counts, (np.repeat(np.arange(len(names)), words.counts()), np.searchsorted(terms, words.hash)), 1)
    return terms, names, counts


def _find(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Position of each hash in ``terms``, or -1."""
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, at, -1)


class FullTexts:
    """Tells which licence a whole text is. A word weighs more the fewer licences use it; one that none uses weighs most."""

    def __init__(self, texts: dict[str, str]):
        self.terms, names, counts = _vocabulary({name: [text] for name, text in texts.items()})
        self.shortest = counts.sum(axis=1).min()
        self.names = np.array([*names, None], dtype=object)
        self.idf = np.log((len(names) + 1) / np.append((counts > 0).sum(axis=0), 1))
        weighted = counts * self.idf[:-1]
        self.models = weighted / np.linalg.norm(weighted, axis=1, keepdims=True)

    def match(self, hashes: np.ndarray, owner: np.ndarray, rows: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """The licence of each of ``rows`` texts and its cosine. It is None below ``threshold``, and unless the text is twice
        as near to it as to any other. The cosine is 0 for texts that mostly use words of no licence, and for unclear
        ones shorter than any full licence, which are notices."""
        at, words = _find(self.terms, hashes), np.bincount(owner, minlength=rows)
        likely = np.bincount(owner, at >= 0, rows) * 2 > words
        inside = likely[owner]
        hashes, owner, at = hashes[inside], owner[inside], at[inside]
        order = np.lexsort((hashes, owner))
        hashes, owner, at = hashes[order], owner[order], at[order]
        first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(hashes)])
        weight = np.diff(np.append(first, len(hashes))) * self.idf[at[first]]  # -1 is the weight of words that no licence uses
        owner, at = owner[first], at[first]
        norm = np.sqrt(np.bincount(owner, weight * weight, rows))
        known = at >= 0
        owner, at, weight = owner[known], at[known], weight[known]
        cosine = np.stack([np.bincount(owner, weight * model[at], rows) for model in self.models]) / np.where(norm > 0, norm, 1)
        second, best = np.sort(cosine, axis=0)[-2:]
        clear = (best >= threshold) & (2 * (1 - best) <= 1 - second)
        return self.names[np.where(clear, cosine.argmax(axis=0), -1)], np.where(clear | (words >= self.shortest), best, 0)


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, n``: the number of texts that have each word, in parts to be summed; without a word, that of all texts."""
    held, size, rows = [], 0, 0

    def summed() -> pa.RecordBatch:
        values, at = np.unique(np.concatenate([h for h, _ in held]), return_inverse=True)
        n = np.bincount(at, np.concatenate([n for _, n in held]), len(values)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["word", "n"])

    for block in blocks(batches):
        words, text = _lines(block.column("text"))
        order = np.argsort(words.hash, kind="stable")  # equal words stay in the order of their texts
        value, owner = words.hash[order], np.repeat(text, words.counts())[order]
        new = np.ones(len(value), dtype=bool)
        new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        held.append(np.unique(value[new], return_counts=True))
        size, rows = size + len(held[-1][0]), rows + block.num_rows
        if size > HELD:
            yield summed()
            held, size = [], 0
    if held:
        yield summed()
    yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([rows])], names=["word", "n"])


def detect_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = 0.7,
                    texts: dict[str, str] | None = None) -> DataFrame:
    """``path, license, similarity`` per row of ``files`` (``path, text``): the licence that the whole text is, or else the
    one whose template is most like some passage of it; null below ``threshold``. Document frequencies of passages come from
    all rows. ``texts`` are at least two full licences by name, by default :func:`licence_texts`.

    A licence file that is at least half as near to a full licence as ``threshold`` asks, but clearly none of them, gets null: its passages
    may speak of other licences. A version that is not among ``texts`` can be taken for the version nearest to it.
    """
    full = FullTexts(texts or licence_texts())
    terms, names, counts = _vocabulary(templates)
    known = F.lit(terms.view(np.int64).tolist())
    rows = files.select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    frequencies = checkpoint(rows.mapInArrow(_text_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "frequencies")
    found = {r["word"]: r["n"] for r in frequencies.where(F.col("word").isNull() | F.array_contains(known, F.col("word"))).collect()}
    total = found.get(None, 0)

    def rarity(n: np.ndarray) -> np.ndarray:
        return np.log((total + 1) / (n + 1)) + 1

    idf = rarity(np.array([found.get(t, 0) for t in terms.view(np.int64).tolist()]))
    weighted = counts * idf
    models = weighted / np.linalg.norm(weighted, axis=1, keepdims=True)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words, and their lines, of the lines that are notices if their other words weigh the least, which is 1."""
        key = TaskContext.get().partitionId() << 40
        for block in blocks(batches):
            words, text = _lines(block.column("text"))
            at, line = _find(terms, words.hash), np.repeat(np.arange(len(text)), words.counts())
            whole, likeness = full.match(words.hash, text[line], block.num_rows, threshold)
            kept = (np.bincount(line, np.where(at >= 0, idf[at], 0), len(text)) > np.bincount(line, at < 0, len(text)))[line]
            kept &= np.equal(whole, None)[text[line]]
            offsets = pa.array(np.searchsorted(text[line[kept]], np.arange(block.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(key, key + block.num_rows)), block.column("path"), pa.ListArray.from_arrays(offsets, pa.array(words.hash[kept].view(np.int64))),
                 pa.ListArray.from_arrays(offsets, pa.array(line[kept])), pa.array(whole, pa.string()), pa.array(likeness)],
                names=["row", "path", "words", "lines", "whole", "likeness"])
            key += block.num_rows

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few rows at a time, since each may hold a long licence.
        for block in (batch.slice(i, 256) for batch in batches for i in range(0, batch.num_rows, 256)):
            flat = {c: block.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("words", "lines", "others", "n")}
            others, where = np.unique(flat["others"].astype(np.int64), return_index=True)
            hashes = flat["words"].astype(np.int64)
            at = _find(terms, hashes.view(np.uint64))
            weight = idf[at]
            weight[at < 0] = rarity(flat["n"][where].astype(np.float64))[np.searchsorted(others, hashes[at < 0])]
            owner = np.repeat(np.arange(block.num_rows), block.column("words").value_lengths().to_numpy(zero_copy_only=False))
            number = flat["lines"].astype(np.int64)
            starts = np.ones(len(number), dtype=bool)
            starts[1:] = (number[1:] != number[:-1]) | (owner[1:] != owner[:-1])
            line, text, number = np.cumsum(starts) - 1, owner[starts], number[starts]
            own = np.bincount(line, np.where(at >= 0, weight, 0), len(text))
            notice = own > np.bincount(line, weight, len(text)) / 2
            follows = np.zeros(len(text), dtype=bool)
            follows[1:] = notice[:-1] & (text[1:] == text[:-1]) & (number[1:] == number[:-1] + 1)
            opens = notice & ~follows
            passage = np.where(notice, np.cumsum(opens) - 1, -1)[line]
            inside, n = passage >= 0, int(opens.sum())
            best, name = np.zeros(block.num_rows), np.full(block.num_rows, -1)
            for first in range(0, n, 4096):
                here = inside & (passage >= first) & (passage < first + 4096)
                vectors = np.zeros((min(4096, n - first), len(terms) + 1))
                np.add.at(vectors, (passage[here] - first, at[here]), weight[here])  # the last column takes other words
                cosine = vectors[:, :-1] @ models.T / np.linalg.norm(vectors, axis=1, keepdims=True)
                for owner, k, value in zip(text[opens][first:first + 4096], cosine.argmax(axis=1), cosine.max(axis=1), strict=True):
                    if value > best[owner]:
                        best[owner], name[owner] = value, k
            yield pa.RecordBatch.from_arrays(
                [block.column("path"), pa.array([names[k] if v >= threshold else None for k, v in zip(name, best, strict=True)], pa.string()), pa.array(best),
                 block.column("whole"), block.column("likeness")], names=["path", "license", "similarity", "whole", "likeness"])

    notices = checkpoint(rows.mapInArrow(likely, "row bigint, path string, words array<bigint>, lines array<bigint>, whole string, likeness double"), "notices")
    others = notices.select("row", F.explode(F.array_except("words", known)).alias("word"))
    counted = (splittable_join(others, frequencies.where("word is not null"), "word").groupBy("row")
               .agg(F.collect_list("word").alias("others"), F.collect_list("n").alias("n")))
    found = notices.join(counted, "row", "left").select("path", "words", "lines", "others", "n", "whole", "likeness").mapInArrow(
        matched, "path string, license string, similarity double, whole string, likeness double")
    unclear = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False)) & (F.col("likeness") >= threshold / 2)
    as_whole = F.col("whole").isNotNull() | unclear
    return found.select("path", F.when(as_whole, F.col("whole")).otherwise(F.col("license")).alias("license"),
                        F.when(as_whole, F.col("likeness")).otherwise(F.col("similarity")).alias("similarity"))


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = 0.7) -> DataFrame:
    """``path, license, similarity, effective_license, licensed_by`` for each row of ``files`` (``path, text``).

    ``license`` is the file's own; without one, ``effective_license`` is that of the nearest directory above
    with a licence file, and ``licensed_by`` names the file or directory it comes from. Of several
    licence files in a directory the alphabetically first licence counts. A null path inherits nothing, a null
    text has no notice; repeated rows stay. An empty table gives an empty result, and other columns are not read.
    """
    own = checkpoint(detect_licenses(files, templates, threshold), "licenses")
    folder = F.regexp_replace(F.concat(F.lit("/"), F.col("path")), "/[^/]*$", "")  # "" is the root
    grants = checkpoint(own.where(F.col("path").rlike(LICENCE_FILE) & F.col("license").isNotNull())
                        .groupBy(folder.alias("above")).agg(F.min("license").alias("granted")), "grants")
    folders = own.select(folder.alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    nearest = checkpoint(above.join(grants, "above").groupBy("folder").agg(F.max_by(F.struct("above", "granted"), F.length("above")).alias("near"))
                         .select("folder", "near.above", "near.granted"), "nearest")
    return (splittable_join(own.withColumn("folder", F.coalesce(folder, F.lit("\0"))), nearest, "folder", "left")
            .select("path", "license", "similarity", F.coalesce("license", "granted").alias("effective_license"),
                    F.when(F.col("license").isNotNull(), F.col("path")).when(F.col("granted").isNotNull(), F.concat("above", F.lit("/"))).alias("licensed_by")))
