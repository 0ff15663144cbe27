"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row
are bound into one vector: the first letter's vector, rotated twice, times the
second's, rotated once, times the third's. A text is the sum of its bound
vectors, a language the sum over its training texts, and a text gets the
language whose sum points most nearly the same way (cosine).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.words import slices
from wardbook.sources.tables import read_table

DIMENSIONS = 1024
UNKNOWN = "und"
CELLS = 1 << 22
PIECE = 1 << 20


@dataclass
class LanguageProfiles:
    languages: list[str]
    vectors: np.ndarray  # one unit vector for each language


@cache
def _letter_table() -> np.ndarray:
    """For each code point: whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def _letter(code: int) -> np.ndarray:
    """The letter's own vector of +1 and -1 (code 0 stands for any gap between words)."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


def _distinct(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, in order, and the place of each key among them."""
    if size > CELLS:
        return np.unique(keys, return_inverse=True)
    seen = np.zeros(size, bool)
    seen[keys] = True
    values = np.flatnonzero(seen)
    place = np.zeros(size, np.int64)
    place[values] = np.arange(len(values))
    return values, place[keys]


def letter_triples(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every three letters in a row: the text it is in, its place among the distinct ones, and their vectors.

    Letters are lower-cased; what lies between words counts as one gap, also
    before the first and after the last word.
    """
    lowered = [f" {(t or '').lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    letters = np.where(_letter_table()[codes], codes, 0)
    kept = letters > 0
    kept[1:] |= (letters[:-1] > 0) | (text[1:] != text[:-1])
    kept[:1] = True
    alphabet, letters = _distinct(letters[kept], 0x110000)
    text, n = text[kept], len(alphabet)
    whole = text[2:] == text[:-2]
    triples = ((letters[:-2] * n + letters[1:-1]) * n + letters[2:])[whole]
    values, place = _distinct(triples, n**3)
    own = np.stack([_letter(int(c)) for c in alphabet]) if n else np.empty((0, DIMENSIONS), np.float32)
    vectors = np.roll(own, 2, 1)[values // n // n] * np.roll(own, 1, 1)[values // n % n] * own[values % n]
    return text[2:][whole], place, vectors


def _bundle(owner: np.ndarray, place: np.ndarray, vectors: np.ndarray, n: int, weights=None) -> np.ndarray:
    """Sums of the owners' vectors, in blocks of owners, so that the count table stays small."""
    out = np.empty((n, DIMENSIONS), np.float32)
    step = max(1, CELLS // max(1, len(vectors)))
    for start in range(0, n, step):
        stop = min(n, start + step)
        own = (owner >= start) & (owner < stop)
        counts = np.bincount((owner[own] - start) * len(vectors) + place[own],
                             None if weights is None else weights[own], (stop - start) * len(vectors))
        out[start:stop] = counts.reshape(stop - start, len(vectors)).astype(np.float32) @ vectors
    return out


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language in a task, the sum of its texts' vectors, each text weighing the same."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for start, length in slices(batch.column("text"), PIECE):
            part = batch.slice(start, length)
            names, lang = np.unique(np.array(part.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            text, place, vectors = letter_triples(part.column("text").to_pylist())
            weights = 1 / np.maximum(np.bincount(text, minlength=length), 1)
            for name, total in zip(names, _bundle(lang[text], place, vectors, len(names), weights[text]), strict=True):
                sums[name] = sums.get(name, 0) + total.astype(np.float64)
    if sums:
        yield pa.RecordBatch.from_arrays([
            pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "total"])


def train(docs: DataFrame) -> LanguageProfiles:
    """Profiles of all languages named in docs (text, lang), from every text with a language."""
    sums = docs.where("lang is not null and text is not null").select("text", "lang").mapInArrow(
        _sums, "lang string, total array<double>")
    cells = sums.select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    rows = cells.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "total")))["total"].alias("total"))
    found = sorted((r["lang"], np.array(r["total"])) for r in rows.toLocalIterator() if np.any(r["total"]))
    vectors = np.array([v / np.linalg.norm(v) for _, v in found], np.float32).reshape(len(found), DIMENSIONS)
    return LanguageProfiles([name for name, _ in found], vectors)


def language(text: str | Column, profiles: LanguageProfiles) -> Column:
    """A struct for each whole text: lang, and score, its cosine with that language's profile (0 to 1).

    A null text, one without a letter, and any text when no language was
    learned get `und` and 0. Of equally near languages the first by name wins.
    """

    def predict(texts: pa.Array) -> pa.Array:
        owner, place, vectors = letter_triples(texts.to_pylist())
        bundles = _bundle(owner, place, vectors, len(texts))
        length = np.linalg.norm(bundles, axis=1)
        near = bundles @ profiles.vectors.T / np.maximum(length, 1e-9)[:, None]
        known = (np.bincount(owner, minlength=len(texts)) > 0) & (len(profiles.languages) > 0)
        best = near.argmax(1) if len(profiles.languages) else np.zeros(len(texts), int)
        names = np.array([*profiles.languages, UNKNOWN], object)[np.where(known, best, len(profiles.languages))]
        score = np.where(known, np.clip(near.max(1, initial=0), 0, 1), 0).astype(float)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

    @F.arrow_udf("lang string, score double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([predict(texts.slice(*span)) for span in slices(texts, PIECE)])

    return run(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter, by a hash of the id, is held out of training."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = train(docs.where(~held_out))
    named = docs.select("doc_id", held_out.alias("held_out"), language("text", profiles).alias("l"))
    return named.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")
