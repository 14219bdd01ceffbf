"""License notices in texts, by diagonal voting over word k-grams.

Every k-gram of a text's words is joined by its hash to the places where it
stands in the known license phrases. A match votes for a diagonal: the place
in the text at which the phrase would start. An intact phrase gathers all its
votes on one diagonal; where words were added or left out, the votes go to
neighbouring diagonals, which are merged for long notices. A span counts when
its matches cover enough of the phrase's words: all of a short phrase, in
place, and most of a long notice. A second, independent hash confirms every match
before it may vote.

Words are found and hashed by vector operations on the text's bytes, as every
word of every text becomes two rows of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.sources.tables import read_table

# A word is a run of ASCII digits and letters, in any case, and of non-ASCII characters. Bytes
# within words have their lower-case value here, all others 0.
_LETTERS = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 0 for b in range(128)] + list(range(128, 256)), np.uint64)

# Label and wording of the phrases that name a license.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

# Label and wording of further license lines and of the standard notices in source files.
NOTICES = [
    ("cc", "licensed under cc by"),
    ("cc", "creative commons attribution"),
    ("reserved", "all rights reserved"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
]

# Words in a k-gram of short phrases and of long ones.
SHORT_K, LONG_K = 2, 5
LONG_WORDS = 10
# Diagonals of a long notice this close together are one span; it must cover this share of the notice.
DRIFT = 3
MIN_COVER = 0.8


# Text is hashed so many bytes at a time.
_BLOCK = 1 << 18
# Odd multipliers of the two hashes: for the bytes of a word and for the words of a k-gram.
_MULTIPLIERS = np.array([[0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], [0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD]], np.uint64)
_GRAMS = "row long, doc_id long, n_words long, at long, hash long, proof long"
# Rows sent to Spark in one batch.
_BATCH_ROWS = 200_000


def _powers(multiplier: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, multiplier), dtype=np.uint64)


def _word_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Both hashes of a text's words, a block at a time."""
    powers = [_powers(m, min(len(text), 2 * _BLOCK)) for m in _MULTIPLIERS[0]]
    start = 0
    while start < len(text):
        end = start + _BLOCK
        while end < len(text) and _LETTERS[text[end]]:  # never cut a word
            end += 1
        values = _LETTERS[np.frombuffer(text[start:end], np.uint8)]
        start = end
        inside = values > 0
        first = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
        if len(first):
            # A byte's place in its word; bytes between words have value 0, so theirs doesn't matter.
            place = np.arange(len(values)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(values)]))
            if len(values) > len(powers[0]):
                powers = [_powers(m, len(values)) for m in _MULTIPLIERS[0]]
            hashes = np.stack([np.add.reduceat(values * p[place], first) for p in powers])
            yield hashes ^ hashes >> np.uint64(29)


def _text_grams(text: bytes, sizes: tuple[int, ...] = (SHORT_K, LONG_K)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and both hashes of a text's k-grams of some sizes; at last its word count as a place with hash 0."""
    carry, seen = np.zeros((2, 0), np.uint64), 0
    for words in _word_hashes(text):
        known = carry.shape[1]
        words = np.concatenate([carry, words], axis=1)
        for k in sizes:
            skip = max(0, known - k + 1)
            n = words.shape[1] - skip - k + 1
            if n > 0:
                powers = [_powers(m, k) for m in _MULTIPLIERS[1]]
                yield np.arange(n) + seen - known + skip, np.stack(
                    [sum(words[h, skip + i : skip + i + n] * powers[h][i] for i in range(k)) for h in range(2)]
                )
        seen += words.shape[1] - known
        carry = words[:, -(LONG_K - 1) :]
    yield np.array([seen]), np.zeros((2, 1), np.uint64)


def _roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per k-gram, and one per text with its id and word count."""
    for batch in batches:
        held, rows = [], 0
        for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
            for at, hashes in _text_grams(text or b""):
                held.append((row, doc_id, at, hashes))
                rows += len(at)
                if rows >= _BATCH_ROWS:
                    yield _gram_batch(held)
                    held, rows = [], 0
        if held:
            yield _gram_batch(held)


def _gram_batch(held: list[tuple]) -> pa.RecordBatch:
    sizes = [len(at) for _, _, at, _ in held]
    at = np.concatenate([a for _, _, a, _ in held])
    hashes = np.concatenate([h for *_, h in held], axis=1).view(np.int64)
    total = (hashes == 0).all(axis=0)
    ids = np.repeat([d or 0 for _, d, _, _ in held], sizes)
    no_id = ~total | np.repeat([d is None for _, d, _, _ in held], sizes)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.repeat([r for r, *_ in held], sizes)),
            pa.array(ids, mask=no_id),
            pa.array(at, mask=~total),
            pa.array(np.where(total, 0, at)),
            pa.array(hashes[0]),
            pa.array(hashes[1]),
        ],
        names=[c.split()[0] for c in _GRAMS.split(", ")],
    )


def _gram_table(spark: SparkSession) -> DataFrame:
    """A row per place of a k-gram in a phrase, and one with hash 0 that every text matches once."""
    rows = [(-1, "", False, 0, 0, 0, 0, 0)]
    for number, (label, phrase) in enumerate(PHRASES + NOTICES):
        n = len(phrase.split())
        k = LONG_K if n >= LONG_WORDS else SHORT_K
        *grams, _ = _text_grams(phrase.encode(), (k,))
        rows += [
            (number, label, number < len(PHRASES), n, k, place, *both)
            for at, hashes in grams
            for place, *both in zip(at.tolist(), *hashes.view(np.int64).tolist())
        ]
    return spark.createDataFrame(
        rows, "phrase int, label string, base boolean, words int, k int, place int, hash long, known long"
    )


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, spans``: one row per row of ``docs``.

    ``spans`` holds, for each license span, its ``label``, its first word
    ``start`` (from 0), the share ``cover`` of the phrase that was found and
    whether it is a ``base`` phrase naming a license. A null text counts as
    empty; repeated rows each get their row. Other columns are not read.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")
    )
    known = F.broadcast(_gram_table(docs.sparkSession))  # a few hundred rows
    votes = texts.mapInArrow(_roll, _GRAMS).join(known, "hash").where("proof = known")

    of = ["row", "phrase", "label", "base", "words", "k"]
    diagonals = votes.groupBy(*of, (F.col("at") - F.col("place")).alias("start")).agg(
        F.collect_set("place").alias("places"), F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words")
    )
    in_order = Window.partitionBy("row", "phrase").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(in_order) > F.when(F.col("words") >= LONG_WORDS, DRIFT).otherwise(0), F.lit(True))
    runs = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order))
    spans = runs.groupBy(*of, "span").agg(
        F.min("start").alias("start"),
        F.flatten(F.collect_list("places")).alias("places"),
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("k") - 1)))))
    needed = F.when(F.col("words") >= LONG_WORDS, MIN_COVER).otherwise(1.0)
    cover = F.when(F.col("words") > 0, covered / F.col("words"))
    found = F.when(cover >= needed, F.struct("label", "start", cover.alias("cover"), "base"))
    return spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.collect_list(found).alias("spans")
    ).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in the ``documents`` table, summed up per document.

    ``n_base`` counts the places of the phrases that name a license,
    ``first_word`` and ``last_word`` are the first and the last of them, and
    ``score`` is the best cover of any span.
    """
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.col("spans")["cover"]), F.lit(0.0)).alias("score"),
    )
