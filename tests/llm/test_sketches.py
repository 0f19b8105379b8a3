"""Sketches of shingle sets, by which pairs are ruled out before their sets are compared."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm import jaccard


def bits(sketch: np.ndarray) -> int:
    return int(np.unpackbits(sketch.view(np.uint8)).sum())


def test_sketches_never_differ_in_more_bits_than_their_sets():
    values = np.random.default_rng(3).integers(0, 1 << 64, 900, np.uint64)
    for size in (0, 1, 31, 32, 33, 700):
        left, right = values[:size], values[size // 10 : size + 40]
        apart = len(np.setxor1d(left, right))
        for words in (1, 8, jaccard.sketch_words(size)):
            difference = jaccard.parity_sketch(left, words) ^ jaccard.parity_sketch(right, words)
            assert bits(difference) <= apart


def test_near_sets_with_sketches_of_different_lengths_are_linked(spark):
    words = [f"w{i}" for i in range(140)]
    texts = [" ".join(words[:n]) for n in (140, 130, 125, 60)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard.near_duplicates(docs, width=4, percent=85).orderBy("doc_id").collect()
    assert [row["component_id"] for row in found] == [0, 0, 0, 3, 4, 5]


def test_suffix_filter_folds_the_longer_sketch(spark):
    hashes = np.random.default_rng(5).integers(0, 1 << 64, 70, np.uint64)
    rows = [
        (key, n, jaccard.parity_sketch(hashes[start : start + n], jaccard.sketch_words(n)).tolist())
        for key, start, n in [(1, 0, 70), (2, 0, 60), (3, 10, 60), (4, 40, 30)]
    ]
    assert len({len(sketch) for _, _, sketch in rows}) > 1
    sketches = spark.createDataFrame(rows, "key long, n_shingles long, sketch array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4)], "a long, b long")
    kept = jaccard.alike(pairs, sketches, 80).agg(F.sort_array(F.collect_list("b"))).first()[0]
    assert kept == [2, 3]
