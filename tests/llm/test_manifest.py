"""The Merkle manifest against a plain Python tree, with odd rows. The documents are made up."""

from __future__ import annotations

import hashlib

import pytest

from wardbook.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def top(level: list[str]) -> str:
    while len(level) > 1:
        level = [sha(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0]


ODD = [(None, "a", None, 3, None), (None, None, None, None, None), (1, "a", "", 0, ""), (1, "a", "", 0, ""),
       (2, "b", "fr", 5, "É" * 9000), (-7, "b", "fr", 5, "Two\nlines")]
MANY = [(i % 590, "s", "en", i, f"Text {i}") for i in range(600)]


@pytest.mark.parametrize("rows", [ODD, MANY, [*ODD, *MANY], ODD[:1]], ids=["odd", "one language", "all", "one row"])
def test_manifest_equals_plain_tree(spark, rows):
    docs = spark.createDataFrame([(*r, r[4] and r[4].lower(), "x") for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, low string, at string")
    found = manifest.proven_documents(docs, "low").collect()
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf(*r)))
    tops = {lang: top([own for *_, own in sorted(leaves)]) for lang, leaves in trees.items()}
    root = top([tops[lang] for lang in sorted(tops, key=lambda t: (t is not None, (t or "").encode()))])
    assert sorted((str(r.doc_id), r.leaf, r.subroot) for r in found) == sorted(
        (str(r[0]), leaf(*r), tops[r[2]]) for r in rows)
    assert {r.root for r in found} == {root}
    same = {leaf(*r) for r in rows if r[4] == (r[4] and r[4].lower())}
    assert all(r.verified == (r.leaf in same) == (r.folded_root == root) for r in found)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.proven_documents(docs).collect() == []
