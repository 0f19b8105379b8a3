"""Benchmark passages in documents, against a plain search through all windows."""

import random
import re

import pytest

from roadpulse.llm import contamination

VOCABULARY = "road mill bridge harbour town grey old É漢 9 Über".split()


def invented(pick: random.Random, n: int) -> str:
    return "".join(pick.choice(VOCABULARY) + pick.choice([" ", ", ", "\n", "--"]) for _ in range(n))


def words(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(text: str | None, items: list[tuple], width: int) -> tuple[int, int, set]:
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        size = min(width, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), len(hit), found


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(4)
    items = [(i, invented(pick, pick.choice([2, 3, 5, 12, 30]))) for i in range(25)]
    items += [(25, None), (26, ""), (27, "...") , (28, items[4][1]), (28, items[4][1])]
    docs = [(i, invented(pick, pick.randrange(60)) + items[i % 25][1] + invented(pick, 9)) for i in range(150)]
    docs += [(150, None), (151, ""), (152, " .. "), (153, items[0][1]), (154, "mill " * 50_000), (154, "mill " * 50_000)]
    documents = spark.createDataFrame([(i, t, "mine", 7) for i, t in docs], "doc_id long, text string, matches string, n_words int")
    return docs, items, documents, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("width", [10, 4])
def test_matches_cover_the_words_of_all_windows(tables, width):
    docs, items, documents, benchmark = tables
    found = contamination.find_benchmark(documents, benchmark, width)
    rows = found.select("document.doc_id", "n_words", contamination.words_covered("matches").alias("hit"), "matches")
    got = sorted((r.doc_id, r.n_words, r.hit, sorted({m.item_id for m in r.matches})) for r in rows.collect())
    plain = {i: expected(text, items, width) for i, text in docs}
    assert got == sorted((i, *plain[i][:2], sorted(plain[i][2])) for i, _ in docs)


def test_matches_are_verbatim_and_as_long_as_can_be(tables):
    docs, items, documents, benchmark = tables
    texts, passages, seen = dict(docs), dict(items), 0
    for row in contamination.find_benchmark(documents, benchmark).select("document.doc_id", "matches").collect():
        own = words(texts[row.doc_id])
        for m in row.matches:
            theirs = words(passages[m.item_id])
            a, b = m.word, m.item_word
            assert own[a : a + m.length] == theirs[b : b + m.length]
            assert a == 0 or b == 0 or own[a - 1] != theirs[b - 1]
            assert own[a + m.length : a + m.length + 1] != theirs[b + m.length : b + m.length + 1] or b + m.length == len(theirs)
            seen += 1
    assert seen > 100


def test_a_benchmark_in_blocks_gives_the_same(tables, monkeypatch):
    _, _, documents, benchmark = tables
    whole = contamination.find_benchmark(documents, benchmark).select("document.doc_id", "matches").collect()
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 900)
    parts = contamination.find_benchmark(documents, benchmark).select("document.doc_id", "matches").collect()
    assert sorted((r.doc_id, sorted(r.matches)) for r in parts) == sorted((r.doc_id, sorted(r.matches)) for r in whole)


def test_affected_documents_are_removed(tables):
    docs, items, documents, benchmark = tables
    left = contamination.remove_contaminated(documents, benchmark)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, t in docs if not expected(t, items, 10)[1])


def test_empty_tables(tables):
    docs, _, documents, benchmark = tables
    assert contamination.find_benchmark(documents.limit(0), benchmark).count() == 0
    assert contamination.remove_contaminated(documents, benchmark.limit(0)).count() == len(docs)
