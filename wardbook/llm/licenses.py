"""License notices in texts, found despite small edits.

A notice with at most k errors, cut into k + 1 pieces, has at least one piece
unharmed (pigeonhole). One automaton finds all pieces of all notices in a
text; around each hit, a bounded-error regular expression confirms the notice
and gives its span and number of errors.
"""

from __future__ import annotations

from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.words import slices, split_words
from wardbook.sources.tables import read_table

# Phrases that name a license when their words stand one after another.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening words of common notices, lower-case, and the license each stands for.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "licensed under the apache license, version 2.0": "apache",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms, with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
    "licensed under a creative commons attribution": "cc-by",
    "free and unencumbered software released into the public domain": "unlicense",
}
CHARS_PER_ERROR = 10

FOUND = ("n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
         "notices array<struct<label string, start long, end long, errors long, score double>>")

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False


def allowed_errors(notice: str) -> int:
    return len(notice) // CHARS_PER_ERROR


@cache
def _searcher() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern]]:
    """An automaton of all pieces, each with its notices and places, and the notices' patterns."""
    places: dict[str, list[tuple[str, int]]] = {}
    for notice in NOTICES:
        cuts = np.linspace(0, len(notice), allowed_errors(notice) + 2).astype(int)
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            places.setdefault(notice[start:end], []).append((notice, int(end)))
    automaton = ahocorasick.Automaton()
    for piece, where in places.items():
        automaton.add_word(piece, where)
    automaton.make_automaton()
    patterns = {n: regex.compile(f"(?b)(?:{regex.escape(n)}){{e<={allowed_errors(n)}}}") for n in NOTICES}
    return automaton, patterns


def find_notices(text: str) -> list[dict]:
    """Notices in a lower-cased text, in order: label, span, errors and score (1 if unedited)."""
    automaton, patterns = _searcher()
    regions: dict[str, list[list[int]]] = {}
    for last, where in automaton.iter(text):
        for notice, end in where:
            slack = allowed_errors(notice)
            start = max(0, last + 1 - end - slack)
            stop = last + 1 - end + len(notice) + slack
            own = regions.setdefault(notice, [])
            if own and start <= own[-1][1]:
                own[-1][1] = max(stop, own[-1][1])
            else:
                own.append([start, stop])
    found = []
    for notice, spans in regions.items():
        for start, stop in spans:
            for m in patterns[notice].finditer(text, start, stop):
                errors = sum(m.fuzzy_counts)
                found.append({"label": NOTICES[notice], "start": m.start(), "end": m.end(), "errors": errors,
                              "score": 1 - errors / len(notice)})
    return sorted(found, key=lambda x: (x["start"], x["end"], x["label"]))


def _phrases(texts: pa.Array) -> dict[str, list]:
    words = split_words(texts, _WORD_BYTES)
    hashes, text = words.hashes(), words.text_of_word()
    starts = [np.empty(0, np.int64)]
    names: list[set[str]] = [set() for _ in range(len(texts))]
    for phrase, label in PHRASES.items():
        wanted = split_words(pa.array([phrase]), _WORD_BYTES).hashes()
        at = np.flatnonzero(hashes[: len(hashes) - len(wanted) + 1] == wanted[0])
        for k, h in enumerate(wanted[1:], 1):
            at = at[hashes[at + k] == h]
        at = at[text[at] == text[at + len(wanted) - 1]]
        starts.append(at)
        for i in text[at]:
            names[i].add(label)
    at = np.sort(np.concatenate(starts))
    first, last = np.searchsorted(at, words.bounds[:-1]), np.searchsorted(at, words.bounds[1:])
    begin = words.bounds
    return {
        "n_words": np.diff(words.bounds).tolist(),
        "n_phrases": (last - first).tolist(),
        "first_word": [int(at[i] - begin[k]) if j > i else None for k, (i, j) in enumerate(zip(first, last, strict=True))],
        "last_word": [int(at[j - 1] - begin[k]) if j > i else None for k, (i, j) in enumerate(zip(first, last, strict=True))],
        "phrase_labels": [sorted(n) for n in names],
    }


def license_notices(text: str | Column) -> Column:
    """A struct of what the whole text says about licenses.

    n_words; n_phrases, first_word, last_word and phrase_labels of the plain
    phrases (word numbers from 0, null without a phrase); and notices, with
    label, character span, errors and score of every notice found within its
    error bound. A-Z count as a-z; a null text counts as empty.
    """

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows: list[dict] = []
        for start, length in slices(texts):
            part = texts.slice(start, length)
            found = _phrases(part)
            found["notices"] = [find_notices((t or "").encode().translate(_LOWER).decode()) for t in part.to_pylist()]
            rows += [dict(zip(found, row, strict=True)) for row in zip(*found.values(), strict=True)]
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
            ("phrase_labels", pa.list_(pa.string())),
            ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                            ("errors", pa.int64()), ("score", pa.float64())])))]))

    return scan(text)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document: plain phrases and notices with small edits."""
    found = read_table(spark, root, "documents").select("doc_id", license_notices("text").alias("f"))
    labels = F.array_sort(F.array_union("f.phrase_labels", F.col("f.notices.label")))
    best = F.when(F.col("f.n_phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("f.notices.score"), F.lit(0.0)))
    return found.select(
        "doc_id", "f.n_words", F.col("f.n_phrases").alias("n_base"), "f.first_word", "f.last_word",
        F.array_join("f.phrase_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        best.alias("score"), F.col("f.notices").alias("notices"))
