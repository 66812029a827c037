"""License notices in texts: fixed phrases, and every block of text that holds most of a template's words.

Finding the blocks is an exact set-similarity join of all texts with the templates. The words of the
templates are counted over all texts, and each template is ordered from its rarest word to its most
frequent. A block may miss only some of the words, so it must hold one of the first few: this prefix
decides which parts of which texts are looked at. Of those, parts that hold too few of the words from
their rarest one on are ruled out by position, and blocks are limited to the length at which the
template's words would still be a large enough share. The rest are counted word by word.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONTAINMENT = 0.8

# Phrases that name a license, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices that license texts ask authors to put on their works, with the label of the license's family.
TEMPLATES = [
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "licensed under CC BY-NC 4.0"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "All rights reserved. No part of this publication may be reproduced, distributed, or transmitted in any "
                            "form or by any means without the prior written permission of the publisher"),
]

# Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
_NORMAL = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256))


def words_of(text: str | bytes) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text.encode() if isinstance(text, str) else text).translate(_NORMAL).split()


class Template:
    """A notice's distinct words from the rarest to the most frequent, and what a block must hold of them."""

    def __init__(self, label: str, text: str, counts: Mapping[bytes, int], containment: float):
        words = words_of(text)
        self.label = label
        self.order = {word: i for i, word in enumerate(sorted(set(words), key=lambda word: (counts.get(word, 0), word)))}
        self.needed = max(1, math.ceil(len(self.order) * containment - 1e-9))
        self.longest = int(len(words) / containment + 1e-9)
        self.prefix = set(list(self.order)[:len(self.order) - self.needed + 1])

    def blocks(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """``(start, end, containment)`` of separate stretches covered by blocks that hold enough of the words."""
        order, reach = self.order, self.longest - 1
        at = [i for i, word in enumerate(words) if word in order]
        low = 0
        while low < len(at):
            # The part of the text around the next prefix words, up to a gap that no block spans.
            while low < len(at) and words[at[low]] not in self.prefix:
                low += 1
            if low == len(at):
                return
            first, high, until = bisect_left(at, at[low] - reach), low, at[low] + 2 * reach
            while high < len(at) and at[high] <= until:
                if words[at[high]] in self.prefix:
                    until = at[high] + 2 * reach
                high += 1
            low, part = high, at[first:high]
            if len({order[words[i]] for i in part}) >= self.needed:
                yield from self._covered(words, part)

    def _covered(self, words: list[bytes], part: list[int]) -> Iterator[tuple[int, int, float]]:
        held: Counter[bytes] = Counter()
        left, start, end, most = 0, -1, -1, 0
        for here in part:
            held[words[here]] += 1
            while here - part[left] >= self.longest:
                word = words[part[left]]
                held[word] -= 1
                if not held[word]:
                    del held[word]
                left += 1
            if len(held) >= self.needed:
                if end >= 0 and part[left] >= end:
                    yield start, end, most / len(self.order)
                    start, most = -1, 0
                start, end, most = (part[left] if start < 0 else start), here + 1, max(most, len(held))
        if end >= 0:
            yield start, end, most / len(self.order)


def count_words(texts: DataFrame, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs in all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(filter(wanted.__contains__, words_of(text.as_py())))
        yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    rows = texts.select("text").mapInArrow(counted, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Return ``doc_id, n_words, phrases, notices`` for each row.

    ``phrases`` lists every place where a phrase's words stand in a row, as structs ``label, start``.
    ``notices`` lists the stretches of text that hold at least the share ``containment`` of a
    template's distinct words within the template's length divided by ``containment``, as structs
    ``label, start, end, containment``; blocks that overlap make one stretch. Places are word numbers
    from 0. Every row gives one row, also where ids are missing or repeated; a null or empty text
    has no words. Other columns are ignored.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment is a share above 0")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = count_words(texts, frozenset(word for _, text in templates for word in words_of(text)))
    notices = [Template(label, text, counts, containment) for label, text in templates]
    rare = frozenset().union(*(notice.prefix for notice in notices))
    named = [(label, re.compile(rb"(?<= )" + b" ".join(words_of(phrase)) + rb"(?= )")) for phrase, label in phrases.items()]
    place = pa.struct([("label", pa.string()), ("start", pa.int64())])
    stretch = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())])

    def scan(text: bytes) -> tuple[int, list[dict], list[dict]]:
        words = words_of(text)
        line = b" %b " % b" ".join(words)
        places = [{"label": label, "start": line.count(b" ", 0, hit.start()) - 1} for label, pattern in named for hit in pattern.finditer(line)]
        if rare.isdisjoint(words):
            return len(words), places, []
        return len(words), places, [{"label": notice.label, "start": start, "end": end, "containment": share} for notice in notices
                                    if not notice.prefix.isdisjoint(words) for start, end, share in notice.blocks(words)]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.list_(place)),
                                   pa.array([f[2] for f in found], pa.list_(stretch))], ["doc_id", "n_words", "phrases", "notices"])

    return texts.mapInArrow(scanned, "doc_id bigint, n_words bigint, phrases array<struct<label: string, start: bigint>>, "
                                     "notices array<struct<label: string, start: bigint, end: bigint, containment: double>>")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its phrases' number, first and last place and labels, the labels that notices add, and a score.

    The score is 1 where a phrase names a license, else the largest share that a notice holds of a template.
    """
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    named, noticed = F.col("phrases.label"), F.col("notices.label")
    best = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, noticed)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(best).alias("score"))
