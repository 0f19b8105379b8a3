"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import phrases

WORDS = "grey harbour town Über old mill É 漢字 road #1".split()


def invented(pick: random.Random, n: int) -> str:
    parts = []
    for _ in range(n):
        parts += ["the old Mill road"] if pick.random() < 0.1 else [pick.choice(WORDS)]
        parts += [pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", "; "])]
    return "".join(parts)


def plain(rows: list[tuple], least: int, covered: int, top: int) -> list[tuple]:
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = set()
    for (lang, *words), a in often.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i : i + size])
                if 100 * a >= covered * often[part]:
                    inside.add(part)
    found = []
    for (lang, *words), a in often.items():
        if (lang, *words) not in inside:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
                cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.append((lang, -score, -a, " ".join(words).encode(), left, right, total[lang]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    texts = [(pick.choice(["en", "en", "de", None, "und"]), invented(pick, pick.randrange(120))) for _ in range(200)]
    return [*texts, texts[0], texts[0], ("en", None), ("en", ""), ("fr", " ., "), ("de", "mill " * 30_000)]


@pytest.mark.parametrize(("least", "covered", "top"), [(20, 100, 2000), (5, 60, 2000), (20, 100, 7)])
def test_collocations(spark, rows, least, covered, top):
    table = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, phrase string")
    got = [tuple(r) for r in phrases.collocations(table, least, covered, top).collect()]
    want = plain(rows, least, covered, top)
    assert sorted(got) == want and len(want) > 20


def counted(rows: list[tuple]) -> Counter:
    """Every phrase of every language, by the steps that a task takes."""
    columns = [pa.array([lang or "und" for lang, _ in rows]), pa.array([text for _, text in rows])]
    every = np.full(1 << (phrases.MAP_BITS - 6), ~np.uint64(0))
    out = Counter()
    for part in phrases.parts_of([pa.RecordBatch.from_arrays(columns, names=["lang", "text"])]):
        for row in phrases.written_out(part, every).to_pylist():
            out[row["lang"], row["phrase"], row["size"]] += row["f"]
    return +out


def test_colliding_fingerprints_do_not_change_counts(rows, monkeypatch):
    want = counted(rows)

    class Coarse(phrases.Phrases):
        def fingerprints(self, size):
            first, prints = super().fingerprints(size)
            return first, prints >> np.uint64(58)

    monkeypatch.setattr(phrases, "Phrases", Coarse)
    assert counted(rows) == want
    monkeypatch.setattr(phrases, "mixed", lambda values: values & np.uint64(3))
    assert counted(rows) == want


def test_long_texts_are_cut_between_pieces(rows, monkeypatch):
    want = counted(rows)
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", 100)
    assert counted(rows) == want


def test_no_rows(spark, rows):
    table = spark.createDataFrame(rows, "lang string, text string")
    assert phrases.collocations(table.limit(0)).count() == 0
    assert phrases.collocations(table.where("text is null")).count() == 0


def test_phrases_are_written_out_once_however_many_texts_hold_them(spark, monkeypatch):
    written = []
    write = phrases._written
    monkeypatch.setattr(phrases, "_written", lambda *args: written.append(write(*args)) or written[-1])
    texts = [("en", f"the old mill road by the harbour. only {i}") for i in range(400)]
    table = spark.createDataFrame(texts, "lang string, text string").repartition(40)
    found = phrases.phrase_counts(table, 400).count()
    # The total, 7 different words, and the 18 phrases of 2 to 5 words in a sentence of 7.
    assert found == 26
    assert found <= written[0].count() < 2 * found


def test_phrases_that_share_a_fingerprint_are_counted_by_their_texts(spark, rows, monkeypatch):
    table = spark.createDataFrame(rows, "lang string, text string")
    want = sorted(phrases.phrase_counts(table, 20).collect())
    count, by_text = phrases._frequent, phrases._counted_by_text
    asked = []

    def shared(*args):
        """Counts of some fingerprints as if another phrase, seen 7 times, had them too."""
        other = F.when(F.col("print") % 3 == 0, 7).otherwise(0)
        return count(*args).withColumn("n", F.col("n") + other).withColumn("checks", F.col("checks") + 5 * other)

    monkeypatch.setattr(phrases, "_frequent", shared)
    monkeypatch.setattr(phrases, "_counted_by_text", lambda *args: asked.append(args) or by_text(*args))
    assert sorted(phrases.phrase_counts(table, 20).collect()) == want
    assert len(asked) == 1
