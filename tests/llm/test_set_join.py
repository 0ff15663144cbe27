"""The overlap join against comparing all pairs. The texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wardbook.llm import set_join
from wardbook.llm.tables import rows_with, rows_without, stored

WORDS = [f"{a}{b}" for a in "bdfghklmnprst" for b in ("a", "e", "in", "or", "us")]


def invented(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]


def changed(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = invented(rng, 1)[0]
    return words


def sets_of(text: str | None, n: int = 3) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components_by_pairs(rows: list[tuple], percent: int) -> dict:
    sets = {i: sets_of(t) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if g == high else g for i, g in label.items()}
    return label


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(1)
    for size in [9, 10, 12, 17, 25, 40, 41, 77, 150, 151, 300, 1000, 4000] * 6:
        own = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
        for percent in (80, 90):
            most = int(size * (100 - percent) / percent)  # shingles that only the larger set has
            removed = int(size * (1 - percent / 100))
            replaced = int(size * (100 - percent) / (100 + percent))
            for gone, new in ((0, most), (removed, 0), (replaced, replaced)):
                other = np.unique(np.concatenate([rng.permutation(own)[gone:], rng.integers(0, 1 << 63, new, np.uint64)]))
                of, keys = set_join.slice_keys([own, other], percent)
                assert np.array_equal(own, other) or set(keys[of == 0]) & set(keys[of == 1]), (size, percent, gone, new)


@pytest.mark.parametrize("block", [1 << 19, 1500])
def test_join_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(set_join, "BLOCK_SHINGLES", block)  # the small one splits large groups over many blocks
    rng = random.Random(block)
    base, short, long = invented(rng, 90), invented(rng, 14), invented(rng, 700)
    texts = [" ".join(changed(rng, base + invented(rng, rng.randrange(12)), rng.randrange(4))) for _ in range(120)]
    texts += [" ".join(changed(rng, short, rng.randrange(2))) for _ in range(15)]
    texts += [" ".join(changed(rng, long, rng.randrange(40))) for _ in range(15)]
    texts += [" ".join(invented(rng, rng.randrange(1, 60))) for _ in range(30)]
    rows = list(enumerate([*texts, texts[0].upper(), None, "", " \n", "one two", "ONE two", "x" * 50_000]))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.overlapping_sets(docs, 3, 90).collect()}
    want = components_by_pairs(rows, 90)
    assert found == {i: (len(sets_of(t)), want[i]) for i, t in rows}


def test_missing_ids_and_no_rows(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (4, "A b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, (r.component_id for r in set_join.overlapping_sets(docs).collect()))) == ["4", "4", "4", "None", "None"]
    assert set_join.overlapping_sets(docs.limit(0)).count() == 0


def test_filters_equal_plain_joins(spark):
    rows = spark.range(0, 5000).selectExpr("if(id % 97 = 0, null, id % 1700) as key", "id as other")
    keys = spark.range(0, 4000, 7).selectExpr("id as key")
    for found, kind in ((rows_with(rows, keys), "left_semi"), (rows_without(rows, keys), "left_anti")):
        assert sorted(found.collect(), key=str) == sorted(rows.join(keys, "key", kind).collect(), key=str)
    assert rows_without(rows, keys.limit(0)).count() == 5000


def test_rows_that_share_a_key_are_named_by_small_numbers(spark, monkeypatch):
    """Most of what the join moves is one row per key and class, so both have to stay small."""
    tables = {}

    def kept(df, job):
        return tables.setdefault(job, stored(df, job))

    monkeypatch.setattr(set_join, "stored", kept)
    text = " ".join(f"word{i}" for i in range(400))
    docs = spark.createDataFrame([(i, f"{text} end{i}") for i in range(4)], "doc_id long, text string")
    assert {r.component_id for r in set_join.overlapping_sets(docs, 3, 90).collect()} == {0}
    rows = {r.row for r in tables["classes"].collect()}
    assert {n for r in tables["shared_keys"].collect() for n in (r.a, r.b)} <= rows
