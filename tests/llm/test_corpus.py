"""Corpus operators on small invented rows, checked against plain Python versions."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardbook.llm import archives, decontamination, language, licenses, near_duplicates, packing, page_text, repetition
from wardbook.llm import toxicity, url_rules

# The texts below are made up for these tests.
RNG = random.Random(5)
VOCABULARY = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti") for c in ("n", "p", "", "st")]


def invented(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) + str(RNG.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    long = invented(300)
    edited = long.split()
    edited[150] = "changed"
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one TWO"), (5, long), (6, long.upper()),
            (7, " ".join(edited)), (8, invented(200)), (9, "x" * 70_000), (10, invented(120)), (10, invented(90)),
            (None, invented(60)), (11, invented(9000))]
    return spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id long, text string, lang string, node int")


def shingle_sets(text: str | None, n: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_components(rows, n: int, percent: int) -> dict:
    sets = {i: shingle_sets(t, n) for i, t in rows}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)  # so that the large group is split over blocks
    base = [invented(1) for _ in range(80)]
    texts = []
    for _ in range(60):
        words = list(base)
        for _ in range(RNG.randrange(4)):
            words[RNG.randrange(80)] = invented(1)
        texts.append(" ".join(words))
    rows = list(enumerate([*texts, *[invented(50) for _ in range(20)], texts[3], None, "", "one two", "ONE two"]))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    want = brute_components(rows, 3, 85)
    assert {r.doc_id: r.component_id for r in found} == want
    assert all(r.kept == (r.doc_id == want[r.doc_id]) and r.n_shingles == len(shingle_sets(dict(rows)[r.doc_id], 3))
               for r in found)


def test_one_row_of_each_group_is_kept(spark):
    first, other, third = invented(60), invented(60), invented(60)
    rows = [(1, first), (1, first), (2, other), (2, first), (None, third), (None, third), (3, third), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (2, other), (3, third), (None, None)], key=str)


def test_operators_take_odd_rows_and_empty_tables(spark, odd_docs):
    empty = odd_docs.limit(0)
    assert near_duplicates.near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates.near_duplicates(empty).count() == 0
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "too short")], "item_id int, text string")
    model = toxicity.train(odd_docs, odd_docs.select("doc_id", F.lit(0).alias("toxic")))
    profiles = language.train(empty)
    for column in (repetition.repetition("text"), licenses.license_notices("text"), toxicity.toxicity("text", model),
                   language.language("text", profiles), decontamination.benchmark_passages("text", benchmark)):
        assert len(odd_docs.select(column.alias("c")).collect()) == odd_docs.count()
        assert empty.select(column.alias("c")).collect() == []


def test_repetition_counts_runs_and_lines(spark):
    text = "a b c d\nx y\na b c e\n\nx y\n## é é"
    row = spark.createDataFrame([(text,)], "text string").select(repetition.repetition("text").alias("r")).first().r
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (15, 16, 2, 1, 6)
    assert row.base_failed and not row.kept


def test_packing_round_trip(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(odd_docs, path, capacity=256).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length and zlib.crc32(p.ids) == p.ids_crc32
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    tokenizer = packing.WordTokenizer(path).tokenizer
    text = odd_docs.where("doc_id = 11").first().text
    joined = b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == 11), key=lambda p: p.start))
    assert np.frombuffer(joined, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_OF_TEXT]


def test_packed_corpus_holds_the_token_ids(spark, odd_docs):
    pieces = corpus_pipeline.pack_sequences(spark, odd_docs, "").collect()
    assert len(pieces) >= odd_docs.count()
    assert all(len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32 for p in pieces)


@pytest.mark.parametrize("text", ["Ça va, don't stop... (now)!", "İstanbul ΣΑΣ été", "a b c 12.5% x_y"])
def test_word_by_word_ids_equal_whole_text_ids(text):
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = np.frombuffer(next(tokenizer.encode([text])), "<u4").tolist()
    assert ids == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_benchmark_passages_exact_and_edited(spark):
    item = invented(55)
    edited = item.split()
    edited[27] = "other"
    texts = [f"{invented(101)} {item.upper()} {invented(40)}", f"{invented(33)} {' '.join(edited)} {invented(9)}",
             " ".join(item.split()[:20]), invented(400), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    found = {r.doc_id: r.m for r in docs.select("doc_id", decontamination.benchmark_passages("text", benchmark).alias("m")).collect()}
    assert [(m.item_id, m.start_word, m.similarity) for m in found[0]] == [(7, 101, 1.0)]
    assert [(m.start_word, round(m.similarity, 3)) for m in found[1]] == [(33, round(46 / 56, 3))]
    assert not found[2] and not found[3] and not found[4]


def test_benchmark_passages_with_changed_runs_of_words():
    items, texts, want = [], [], []
    for size, changed in [(59, 2), (100, 5), (200, 15), (400, 30)] * 10:
        words = invented(size).split()
        at = RNG.randrange(5, size - changed - 5)
        items.append(" ".join(words))
        texts.append(" ".join([invented(37), *words[:at], invented(changed), *words[at + changed :], invented(20)]))
        want.append((37, size))
    known = decontamination.Benchmark(list(range(len(items))), items)
    found = known.matches(pa.array(texts))
    assert [[(m["item_id"], m["start_word"], m["n_words"]) for m in f] for f in found] == [[(i, *w)] for i, w in enumerate(want)]


def test_benchmark_passages_of_short_items_and_with_added_words():
    short, long = invented(5), invented(60)
    words = long.split()
    texts = [f"{invented(9)} {short} {invented(3)}", f"{invented(8)} {' '.join(words[:30])} {invented(4)} {' '.join(words[30:])} x"]
    found = decontamination.Benchmark([1, 2], [short, long]).matches(pa.array(texts))
    assert [[(m["item_id"], m["start_word"], m["n_words"]) for m in f] for f in found] == [[(1, 9, 5)], [(2, 8, 64)]]


def test_licenses_with_edits(spark):
    texts = ["Released under the MIT License.", "x released undr the M1T licence y", "mit. License", "under the terms", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(licenses.license_notices("text").alias("f"))
    plain, edited, spread, none, null = (r.f for r in rows.collect())
    assert plain.phrase_labels == ["mit"] and plain.first_word == 3 and plain.notices[0].errors == 0
    assert not edited.phrase_labels and edited.notices[0].label == "mit" and edited.notices[0].errors == 3
    assert spread.n_phrases == 1 and not none.notices and null.n_words == 0 and null.first_word is None


def test_toxic_sentences_are_learned_and_located(spark):
    bad = "You are a blorgh. "  # an invented insult
    rows = [(i, ". ".join(invented(8) for _ in range(6)) + ". " + (bad if i % 5 == 0 else "") + invented(5)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    scored = docs.select("doc_id", "text", toxicity.toxicity("text", toxicity.train(docs, labels)).alias("t"))
    for r in scored.where("doc_id >= 200").collect():
        assert (r.t.score >= toxicity.TOXIC) == (r.doc_id % 5 == 0)
        if r.doc_id % 5 == 0:
            assert r.text.encode()[r.t.worst_start :].decode().startswith("You are a blorgh") or "blorgh" in r.text[r.t.worst_start :][:30]


@pytest.mark.parametrize("toxic_of_ten", [5, 8])
def test_toxic_words_are_learned_where_many_documents_are_toxic(spark, toxic_of_ten):
    bad = "You are a blorgh. "  # an invented insult
    rows = [(i, ". ".join(invented(8) for _ in range(6)) + ". " + (bad if i % 10 < toxic_of_ten else "") + invented(5),
             int(i % 10 < toxic_of_ten)) for i in range(300)]
    rows += [(300 + i, f"Nobody is a blorgh. {invented(20)}", 0) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"))
    scored = docs.where("doc_id < 300").select("toxic", toxicity.toxicity("text", model)["score"].alias("score")).collect()
    assert all((r.score >= toxicity.TOXIC) == r.toxic for r in scored)


def test_languages_held_out(spark, sf001):
    result = language.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = result.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95


def test_archive_round_trip_and_salvage(spark, tmp_path):
    same = "<p>é</p>\r\n\r\nWARC/1.1\r\n" + "z" * 100
    rows = [(3, "http://a/ b", same), (1, "http://a/c", same), (2, None, None), (5, "x", "short"), (6, "x", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archive(pages, f"{tmp_path}/out")
    back = {r.page_id: r for r in archives.read_archive(spark, f"{tmp_path}/out").collect()}
    assert {i: (r.type, r.refers_to) for i, r in back.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 5: ("response", None), 6: ("response", None)}
    assert back[1].payload.decode() == same and back[3].payload_bytes == len(same.encode())
    assert back[3].payload_digest == hashlib.sha256(same.encode()).hexdigest()


def test_salvage_skips_damaged_records():
    def record(body: bytes) -> bytes:
        digest = hashlib.sha256(body).hexdigest().encode()
        return (b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha256:" + digest
                + b"\r\nContent-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n")

    first, second, third = record(b"one"), record(b"two"), record(b"three")
    damaged = second.replace(b"two", b"twx")  # deliberately corrupted
    for data in (first + damaged + third, gzip.compress(first) + gzip.compress(second)[:-6] + gzip.compress(third)):
        found = list(archives.salvage(data))
        assert [r["type"] for r in found] == ["resource", "gap", "resource"]
        assert sum(r["length"] for r in found) == len(data)
        assert found[2]["payload"] == b"three"


def test_page_text_follows_the_host(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class='post-{0}'><h1>Head {0}</h1>"
            "<p>First &amp; <b>bold</b><br>line<p>Second</div><div class=comments><p>{1}</p></div><footer>f</footer>")
    rows = [(i, f"http://a.example/{i}", page.format(i, "long " * 90)) for i in range(3)] + [(9, None, None), (10, "x", "a < b")]
    found = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Head 1\n\nFirst & bold line\n\nSecond"
    assert found[9] == "" and found[10] == "a < b"


@pytest.mark.parametrize("page", [
    "<article><h1>Head</h1><p>Lead</p><div><p>{0}</p></div></article>",
    "<main><section><h1>Head</h1><p>Lead</p></section><section><p>{0}</p></section></main>",
    "<div class=post><h1>Head</h1><p>Lead</p><table><tr><td>{0}</td></tr></table></div>"])
def test_page_text_keeps_what_stands_beside_the_longest_part(page):
    body = "long " * 90
    source = f"<html><body><nav><a href=x>menu</a></nav>{page.format(body)}<footer>f</footer></body></html>"
    assert page_text.text_at(page_text.parse(source), None) == f"Head\n\nLead\n\n{body.strip()}"


def test_url_rules(spark):
    urls = {"http://x.com/a": ("com/", "allow"), "http://EXAMPLE.com/en/1": ("example.com/en/", "block"),
            "https://www.example.com/en/": ("www.example.com/en/", "allow"), "http://a.net/es/?q": ("net/es/", "block"),
            "http://a.org/es/": (None, "allow"), "http://big-casino.org/x": (None, "block"), "notcom": (None, "allow"),
            "http://com": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(pages).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_rules.judge(pages.limit(0)).count() == 0


def test_url_rules_use_whole_hosts_and_paths(spark):
    """Invented urls: what tells unwanted ones apart stands far from the start, after a long part that all share."""
    shared = "http://a-b-c-d-e-f-g.h.i.j.example.org/" + "/".join(f"part{chr(97 + i)}" for i in range(26))
    known = [(f"{shared}/{x}/{y}/end", x == "red" and y == "round") for x in ("red", "blue") for y in ("round", "flat")] * 5
    labelled = spark.createDataFrame(known, "url string, unwanted boolean")
    asked = {f"{shared}/red/round/1": "block", f"{shared}/red/flat/1": "allow", f"{shared}/blue/round/1": "allow"}
    pages = spark.createDataFrame(list(enumerate(asked)), "page_id int, url string")
    found = {r.page_id: r.verdict for r in url_rules.judge(pages, labelled=labelled).collect()}
    assert found == dict(enumerate(asked.values()))
    hosts = {"http://www.casino.org/": "block", "http://casino-a-b-c-d-e-f.x.y.org/": "block", "http://www.y.org/": "allow"}
    pages = spark.createDataFrame(list(enumerate(hosts)), "page_id int, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge(pages).collect()} == dict(enumerate(hosts.values()))


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title></head><body><div class='layout with-sidebar'>{0}<div class=sidebar><p>aside</p></div></div>",
    "<html><head><title>t</title><meta name=a><body>{0}",
    "<html><head><title>t</title><script>'<p>'</script><body><div class=comments><p>first!</p></div>{0}"])
def test_page_text_of_common_layouts(page):
    article = f"<article><header class=entry-header><h1>Head</h1></header><p>{'long ' * 90}</p></article>"
    assert page_text.text_at(page_text.parse(page.format(article)), None) == "Head\n\n" + ("long " * 90).strip()


def test_cells_without_end_tags_stand_side_by_side():
    source = "<body><table>" + "".join(f"<tr><td>a{i}<td><table><tr><td>b</table>c" for i in range(20_000))
    page = page_text.parse(source)
    assert max(page_text.path_of(page, i).count("/") for i in range(0, len(page.containers), 997)) <= 7
    assert page_text.text_at(page, None).startswith("a0\n\nb\n\nc\n\na1\n\nb")
    deep = page_text.parse("<div>" * 50_000 + "text")  # nested as deep as the page says
    assert page_text.text_at(deep, page_text.path_of(deep, 50_000)) == "text"


def test_toxic_words_are_learned_from_long_documents(spark):
    bad = "You are a blorgh. "  # an invented insult
    long = [". ".join(invented(8) for _ in range(400)) + ". " for _ in range(5)]
    rows = [(i, long[i % 5] + (bad if i % 3 == 0 else "") + invented(5), int(i % 3 == 0)) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"))
    scored = docs.select("toxic", F.length("text").alias("n"), toxicity.toxicity("text", model)["score"].alias("score")).collect()
    assert min(r.n for r in scored) > 12_000
    assert all((r.score >= toxicity.TOXIC) == r.toxic for r in scored)


def test_training_texts_stay_within_their_limit():
    assert toxicity._within([(1, 5), (2, 90), (3, 4), (4, 2)], 10) == [1, 3]
