"""The corpus operators against brute force, on small rows made up for the tests."""

import gc
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadpulse.llm import bpe, jaccard, lines, mixing, neighbours, page_text, quality, repeats, url_filter, warc

WORDS = "the road runs past a mill and then over seven old bridges to the grey harbour town".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = prose(1, 120), prose(2, 60)
    rows = [
        (1, base, "b"),
        (2, base, None),
        (3, base.replace("road", "lane", 1), "a"),
        (4, prose(3, 80) + "\n" + passage, "a"),
        (5, passage + "\n" + prose(4, 90), "b"),
        (6, None, "a"),
        (7, "", "c"),
        (8, "two words", "b"),
        (9, "é漢字 <|endoftext|> \t\n  x", None),
        (9, "é漢字 <|endoftext|> \t\n  x", None),
        (10, "ab" * 30_000, "a"),
        (None, prose(5, 30), "a"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_tokens_equal_the_library_and_decode_back(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    got = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in bpe.tokenize_documents(docs, file).collect())
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    want = Counter((i, tuple(library.encode(t, add_special_tokens=False).ids), t) for i, t in texts)
    assert got == want


def codecs_left(batches):
    for _ in batches:
        yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "BpeCodec" for x in gc.get_objects())]})


def test_tokenizing_leaves_no_tables_in_python_workers(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    bpe.tokenize_documents(docs, file).collect()
    left = spark.range(0, 8, numPartitions=8).mapInArrow(codecs_left, "n long").collect()
    assert [r.n for r in left] == [0] * 8


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_documents(docs).collect()
    taken, targets = Counter(), {}
    for r in rows:
        words = r["_passes"] * r["_size"] + r["_part"]
        assert words <= 2 * r["_size"]
        assert words == sum(take.words for take in r["_takes"])
        taken[r["source"]] += words
        targets[r["source"]] = r["_target"]
    assert len(rows) == docs.count()
    assert all(abs(taken[s] - t) <= 2 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["_size"] for r in rows))
    shards = mixing.mixed_shards(docs, 3)
    assert shards.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in shards.collect()) == sum(taken.values())


def test_shards_get_disjoint_takes(spark):
    rows = [(i, prose(i, 5 + i % 40), "abc"[i % 3], "mine", 1.5) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, _source string, _size double")
    takes = [(r.doc_id, *take[:3]) for r in mixing.mix_documents(table, shards=4).collect() for take in r["_takes"]]
    assert len({take[:2] for take in takes}) == len(takes)
    dealt = mixing.mixed_shards(table, 4)
    assert dealt.columns == table.columns
    got = Counter((r.shard, r.doc_id, len(r.text.split())) for r in dealt.withColumn("shard", F.spark_partition_id()).collect())
    assert got == Counter((shard, doc, words) for doc, _, shard, words in takes)
    words = Counter(shard for shard, _, n in got.elements() for _ in range(n))
    assert set(words) == set(range(4)) and max(words.values()) < 1.5 * min(words.values())


def test_pipeline_stages_keep_clashing_columns(spark):
    names = "n_words _doc n_removed _key _source _block _size _take failure_bits document key".split()
    rows = [(i, prose(80 + i % 9, 60), "en", "ab"[i % 2], 400, *names) for i in range(20)]
    rows += [(None, None, None, None, None, *names), (3, "", "en", "a", 0, *names), rows[0]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, "
    table = spark.createDataFrame(rows, schema + ", ".join(f"{name} string" for name in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, "")
        assert kept.columns == table.columns, name
        found = kept.collect()
        assert found and all(list(row)[5:] == names for row in found), name
        assert stage(spark, table.limit(0), "").count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, table, "")
    assert tokens.count() == len(rows)


def test_repeated_strings_are_cut(docs):
    seen, want = set(), {}
    for r in docs.where("doc_id is not null").distinct().orderBy("doc_id").collect():
        data = (r.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        want[r.doc_id] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: bytes(r.kept) for r in got if r.doc_id is not None} == want


def test_near_duplicates(docs):
    groups = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs, 4, 85).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, None: None}


def test_near_duplicates_with_null_and_shared_ids(spark):
    text, other, lone = prose(11, 120), prose(12, 120), prose(13, 120)
    rows = [(7, text), (None, text + " end"), (None, other), (None, other), (None, other + " end")]
    rows += [(8, lone), (8, text + " more"), (9, lone + " end")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    groups = Counter((r.doc_id, r.component_id) for r in jaccard.near_duplicates(table).collect())
    assert groups == {(7, 7): 1, (None, 7): 1, (None, None): 3, (8, 8): 1, (8, 7): 1, (9, 8): 1}
    kept = {(r.doc_id, r.text[:20]) for r in corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()}
    assert kept == {(7, text[:20]), (None, other[:20]), (8, lone[:20])}


def test_repeated_lines_keep_their_first_copy(docs):
    left = {r.doc_id: r for r in lines.remove_repeated_lines(docs).select("document.*", "n_removed", "n_runs").collect()}
    assert (left[4].n_removed, left[5].n_removed, left[5].n_runs) == (0, 1, 1)
    assert left[5].text == prose(4, 90)
    assert left[2].text == "" and left[1].n_removed == 0 and left[6].text is None


def test_repeated_lines_go_to_the_end_of_their_run(spark):
    pick = random.Random(6)
    short = ["mill", "old bridge", "the grey harbour", "over seven old bridges", "so it ends"]
    passage = prose(7, 12) + "\nso it ends"
    rows = [(0, passage), (1, "so it began\n" + passage), (2, passage)]
    rows += [(i, "\n".join(pick.choices([*short, " ", prose(8, 11)], k=pick.randrange(30)))) for i in range(3, 40)]
    seen, want = set(), {}
    for i, text in rows:
        parts = [line for line in text.split("\n") if line.strip()]
        gone = set()
        for a in range(len(parts)):
            runs = {b: tuple(parts[a:b]) for b in range(a + 1, len(parts) + 1)}
            long = {b: run for b, run in runs.items() if len(" ".join(run).split()) >= 10}
            gone.update(k for b, run in long.items() if run in seen for k in range(a, b))
            seen.update(long.values())
        want[i] = [line for k, line in enumerate(parts) if k not in gone]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = lines.remove_repeated_lines(table).select("document.*").collect()
    assert {r.doc_id: [line for line in r.text.split("\n") if line.strip()] for r in left} == want
    assert want[1] == ["so it began"] and want[2] == []


def test_repeated_lines_with_shared_ids_and_clashing_columns(spark):
    passage, other = prose(21, 15), prose(22, 15)
    rows = [(1, passage, 7, "x"), (2, other + "\n" + passage, 8, "y"), (2, prose(23, 12), None, "z")]
    rows += [(2, other + "\n" + passage, 8, "y"), (None, other, 9, None), (None, None, 9, None), (3, " \n", 1, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_removed long, runs string")
    got = Counter((*r.document, r.n_removed) for r in lines.remove_repeated_lines(table).collect())
    want = [(1, passage, 7, "x", 0), (2, prose(23, 12), None, "z", 0), (None, "", 9, None, 1)]
    want += [(2, other, 8, "y", 1)] * 2 + [(None, None, 9, None, 0), (3, " \n", 1, "", 0)]
    assert got == Counter(want)


def test_quality_ledger(docs):
    ledger = {r.doc_id: r for r in quality.quality_ledger(docs).collect()}
    assert ledger[1].failure_bits == 0 and ledger[8].failure_bits & 1
    assert quality.repeated_words(b"a b c d e x a b c d e".split()) == 10
    assert quality.repeated_words(b"a a a a a a a".split()) == 7
    counts = {r.rule: r.n_failed for r in quality.ablation(quality.quality_ledger(docs)).collect()}
    assert counts["too_few_words"] == sum(len((r.text or "").split()) < 10 for r in docs.collect())


def test_vector_search(spark):
    pick = random.Random(3)
    rows = [(i, [pick.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, rows[5][1]), (304, rows[5][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    usable = [r for r in rows if r[0] not in (300, 301, 302)]
    hits = 0
    for query, vector in usable[:300:20]:
        order = sorted((-sum(a * b for a, b in zip(v, vector, strict=True)), i) for i, v in usable if i != query)
        hits += len(got[query] & {i for _, i in order[:5]})
    assert hits >= 0.9 * 5 * 15


def test_vector_search_beside_a_very_long_vector(spark):
    pick = random.Random(5)
    rows = [(i, [pick.gauss(0, 1) for _ in range(16)]) for i in range(3000)]
    table = spark.createDataFrame([*rows, (3000, [1e5] * 16)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0 and vec_id < 3000"), 10).collect()
    found, hits = {(r.query_id, r.vec_id) for r in got}, 0
    for query, vector in rows[::100]:
        order = sorted((-sum(a * b for a, b in zip(v, vector, strict=True)), i) for i, v in rows if i != query)
        hits += sum((query, i) in found for _, i in order[:9])
    assert hits >= 0.9 * 9 * 30


def test_url_rules(spark):
    urls = ["http://A.Net/x", "http://b.example.net/en/1", "http://example.com/de/", "//x", None, "s://y.org/fr/?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, labels).collect()}
    assert rows[0] == ("a.net", "net/", "block") and rows[1][1:] == ("example.net/en/", "allow")
    assert rows[2][1:] == ("example.com/de/", "block") and rows[5][1:] == ("org/fr/", "allow")
    assert rows[3] == rows[4] == ("", None, "allow")


def test_url_rules_are_mined_by_document_number(spark):
    urls = [f"http://{host}.io/en/{n}.html" for host, n in [("spam", 500), ("news", 600)] for n in range(n, n + 30)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://spam.io/en/"])), "page_id long, url string")
    labels = spark.createDataFrame([(n, 1, int(n < 600)) for n in range(500, 630)], "doc_id long, quality int, toxic int")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labels).collect()}
    assert verdicts == {i: "allow" if 30 <= i < 60 else "block" for i in range(61)}


def test_a_few_bad_labels_make_no_rule(spark):
    pages = spark.createDataFrame([(i, f"http://spam.io/en/{i}.html") for i in range(9)], "page_id long, url string")
    labels = spark.createDataFrame([(i, 0, 1) for i in range(2)], "doc_id long, quality int, toxic int")
    assert {r.verdict for r in url_filter.judge_urls(pages, labels).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), labels.limit(0)).count() == 0


def test_many_shared_tokens_are_mined_at_once(spark):
    shared = "/".join(a + b for a in "abcdef" for b in "vwxyz")
    urls = [f"http://{host}.io/{shared}/{n}.html" for host, n in [("spam", 0), ("news", 500)] for n in range(n, n + 500)]
    pages = spark.createDataFrame([*enumerate(urls), (2000, "http://x.io/av"), (2001, "http://spam.org/q")], "page_id long, url string")
    labels = spark.createDataFrame([(n, 1, int(n < 500)) for n in range(1000)], "doc_id long, quality int, toxic int")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labels, rules=()).collect()}
    assert verdicts == {i: "block" if i < 500 or i == 2001 else "allow" for i in [*range(1000), 2000, 2001]}


def test_page_text():
    page = "<body><nav><a href=x>Menu</a></nav><article><h1>A &amp; b</h1><p>One\n two<p>Three</article><footer>f"
    assert page_text.main_text(page) == "A & b\nOne two\nThree"
    assert page_text.main_text("") == ""


ARTICLE = "<h1>Old mill</h1>" + "".join(f"<p>{prose(30 + i, 40)}</p>" for i in range(4))
WRITTEN = "\n".join(["Old mill", *[prose(30 + i, 40) for i in range(4)]])
AROUND = "<body><nav><a href=x>Menu</a> <a href=y>News</a></nav>{}<footer>All rights reserved, {}</footer>"


@pytest.mark.parametrize(
    "name",
    ["content no-sidebar", "has-sidebar site-main", "header-layout-1", "post share-enabled", "search-results", "sidebar"],
)
def test_articles_are_kept_whatever_their_class(name):
    page = AROUND.format(f'<div class="{name}">{ARTICLE}</div>', prose(40, 9))
    assert page_text.main_text(page) == WRITTEN


@pytest.mark.parametrize("tag", ["article", "div"])
def test_parts_beside_the_article_go(tag):
    beside = "".join(
        f'<div class="{name}"><p>{prose(50, 12)}</p></div>'
        for name in ("sidebar", "cookie-notice", "ad", "site-footer", "related-posts")
    )
    comments = f'<section id="comments">{"".join(f"<p>{prose(60 + i, 60)}</p>" for i in range(8))}</section>'
    own = f'<div class="related-work"><p>{prose(70, 30)}</p></div>'
    page = AROUND.format(f"<{tag}>{ARTICLE}{own}</{tag}>{beside}{comments}", "")
    assert page_text.main_text(page) == f"{WRITTEN}\n{prose(70, 30)}"


def test_pages_of_every_kind(spark):
    pages = [(1, None, None, 1), (2, "u", "", 1), (3, "u", "no markup", 1), (3, "u", "no markup", 1)]
    pages.append((4, "u", "<p>" + "word " * 200_000, 1))
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text int")
    got = sorted((r.page_id, len(r.text)) for r in page_text.extract_pages(table).collect())
    assert got == [(1, 0), (2, 0), (3, 9), (3, 9), (4, 999_999)]
    assert page_text.extract_pages(table.limit(0)).count() == 0


def test_archives_read_back_in_segments(spark):
    pages = [(1, "u", "same"), (2, "u", "same"), (3, None, "é\r\n\r\n" * 900), (4, "u", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    read = warc.read_archives(spark, warc.write_archives(table, segment_chars=500)).collect()
    rows = {r.page_id: r for r in read}
    assert len(read) == 4 and (rows["1"].kind, rows["1"].refers_to) == ("revisit", "2")
    assert bytes(rows["3"].payload).decode() == pages[2][2] and rows["4"].payload_bytes == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert jaccard.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert lines.remove_repeated_lines(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
