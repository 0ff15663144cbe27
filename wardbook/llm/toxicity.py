"""Toxic documents and their offending sentences, learned from document labels alone.

Multiple-instance learning: each sentence gets a probability from the words in
it, and a document is toxic if any of its sentences is (noisy-or). The weights
are fitted to document labels. A leak term takes up labels that no
sentence explains, so long clean documents don't add up to a high score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.words import Words, chunks, slices, split_words
from wardbook.sources.tables import read_table

# The model is fitted on about this many labelled documents, chosen by a hash of
# their ids, with no more bytes of text in all. All documents are scored.
TRAINING_DOCUMENTS = 8_000
TRAINING_BYTES = 32_000_000
MIN_DOCUMENTS = 3
STEPS = 400
TOXIC = 0.7

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?\n")] = True


@dataclass
class SentenceModel:
    """Weights of the telling words (by sorted hash), and the bias of a sentence."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(words: Words) -> np.ndarray:
    """The sentence number of each word; a new text starts a new sentence."""
    stops = np.cumsum(_STOPS[words.data])
    return stops[words.starts] + words.text_of_word() if len(words.starts) else np.empty(0, np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            words = split_words(part.column("text"), _LETTERS)
            cuts = pa.array(words.bounds, pa.int32())
            yield pa.RecordBatch.from_arrays([
                part.column("toxic"),
                pa.ListArray.from_arrays(cuts, pa.array(words.hashes().view(np.int64))),
                pa.ListArray.from_arrays(cuts, pa.array(_sentences(words), pa.int32())),
            ], ["toxic", "words", "sentences"])


def fit(toxic: np.ndarray, document: np.ndarray, sentence: np.ndarray, words: np.ndarray) -> SentenceModel:
    """Fit sentence weights to document labels by gradient ascent on the noisy-or likelihood.

    The last three arrays have an entry for each word. Words that occur in
    MIN_DOCUMENTS documents or more, and more often in toxic ones
    than chance explains over so many words, can get a weight; it is never negative.
    """
    values, codes = np.unique(words, return_inverse=True)
    pairs = np.unique(codes * len(toxic) + document)
    seen = np.bincount(pairs // len(toxic), minlength=len(values))
    bad = np.bincount(pairs // len(toxic), toxic[pairs % len(toxic)], len(values))
    share = toxic.mean() if len(toxic) else 0.0
    with np.errstate(divide="ignore", invalid="ignore"):
        part = bad / seen
        surprise = seen * (np.nan_to_num(part * np.log(part / share))
                           + np.nan_to_num((1 - part) * np.log((1 - part) / (1 - share))))
    common = seen >= MIN_DOCUMENTS
    doubled = part * (1 - share) > 2 * share * (1 - part)  # the odds of a toxic document
    telling = np.flatnonzero(common & doubled & (surprise >= np.log(max(common.sum(), 1))))
    if not len(telling):
        return SentenceModel(np.empty(0, np.uint64), np.empty(0), -12.0)
    place = np.full(len(values), -1)
    place[telling] = np.arange(len(telling))
    kept = place[codes] >= 0
    word, (sentences, own) = place[codes[kept]], np.unique(sentence[kept], return_inverse=True)
    home = np.zeros(len(sentences), np.int64)
    home[own] = document[kept]
    weights, bias, leak = np.full(len(telling), 4.0), -4.0, -3.0
    first, second = np.zeros(len(telling) + 1), np.zeros(len(telling) + 1)
    plain = np.bincount(document, minlength=len(toxic)) / 10 + 1  # sentences without telling words, about
    for step in range(1, STEPS + 1):
        chance = 1 / (1 + np.exp(-(bias + np.bincount(own, weights[word], len(sentences)))))
        quiet, hidden = 1 / (1 + np.exp(-bias)), 1 / (1 + np.exp(-leak))
        clean = np.exp(np.bincount(home, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(toxic))
                       + plain * np.log1p(-quiet) + np.log1p(-hidden))
        push = np.where(toxic > 0, clean / np.maximum(1 - clean, 1e-9), -1.0)
        slope = push[home] * chance
        gradient = np.append(np.bincount(word, slope[own], len(telling)) - 0.005 * weights,
                             slope.sum() + (push * plain).sum() * quiet)
        leak += 0.1 * np.sign((push * hidden).sum()) * min(1.0, abs((push * hidden).mean()) * 20)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weights, bias = np.maximum(weights + move[:-1], 0), bias + move[-1]
    return SentenceModel(values[telling], weights, float(bias))


def _within(sizes: list[tuple[int, int]], limit: int) -> list[int]:
    """The ids of documents (id, bytes) that fit into the limit together, taken in order; one too large is passed over."""
    taken, used = [], 0
    for doc_id, size in sizes:
        if used + size <= limit:
            taken.append(doc_id)
            used += size
    return taken


def train(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit a model to the labels (doc_id, toxic) of documents; null labels are left out.

    A document's length doesn't matter for whether it is learned from, unless
    it alone is larger than TRAINING_BYTES.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    order = F.xxhash64("doc_id")
    chosen = labels.where(F.pmod(order, F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.where("text is not null").select("doc_id", "text")
    sizes = texts.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").groupBy("doc_id").agg(
        F.sum(F.octet_length("text")).alias("bytes")).orderBy(order).collect()
    taken = _within(sizes, TRAINING_BYTES)
    if len(taken) < len(sizes):
        chosen = chosen.where(F.col("doc_id").isin(taken))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(
        _features, "toxic int, words array<long>, sentences array<int>").toArrow()
    lists = rows["words"].combine_chunks(), rows["sentences"].combine_chunks()
    sizes = np.diff(lists[0].offsets.to_numpy())
    document = np.repeat(np.arange(len(sizes)), sizes)
    sentence = lists[1].flatten().to_numpy().astype(np.int64)
    return fit((rows["toxic"].to_numpy() > 0).astype(float), document, document * (1 << 32) + sentence,
               lists[0].flatten().to_numpy().view(np.uint64))


def toxicity(text: str | Column, model: SentenceModel) -> Column:
    """A struct for each whole text: score, and where its worst sentence starts and how likely it offends.

    score is the noisy-or over the sentences; n_offending counts those with a
    probability of a half or more; worst_start is a byte position. Null and empty
    texts score 0 and have no worst sentence.
    """

    def score(texts: pa.Array) -> dict:
        words = split_words(texts, _LETTERS)
        hashes, sentence, text_of = words.hashes(), _sentences(words), words.text_of_word()
        at = np.minimum(np.searchsorted(model.words, hashes), max(len(model.words) - 1, 0))
        told = np.flatnonzero(model.words[at] == hashes) if len(model.words) else np.empty(0, np.int64)
        numbers, first, own = np.unique(sentence[told], return_index=True, return_inverse=True)
        chance = 1 / (1 + np.exp(-(model.bias + np.bincount(own, model.weights[at[told]], len(numbers)))))
        home = text_of[told[first]]
        total = 1 - np.exp(np.bincount(home, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(texts)))
        order = np.lexsort((-numbers, chance))
        worst = np.full(len(texts), -1)
        worst[home[order]] = order
        starts = np.searchsorted(sentence, numbers[worst]) if len(numbers) else worst
        none = worst < 0
        begin = np.where(none, 0, words.starts[starts] - words.text_starts[:-1]) if len(numbers) else worst
        return {"score": pa.array(np.clip(total, 0, 1)),
                "n_offending": pa.array(np.bincount(home[chance >= 0.5], minlength=len(texts))),
                "worst_start": pa.array(begin.astype(np.int64), mask=none),
                "worst_score": pa.array(chance[worst] if len(numbers) else np.zeros(len(texts)), mask=none)}

    @F.arrow_udf("score double, n_offending long, worst_start long, worst_score double")
    def run(texts: pa.Array) -> pa.Array:
        parts = [score(texts.slice(*span)) for span in slices(texts)]
        return pa.concat_arrays([pa.StructArray.from_arrays(list(p.values()), list(p)) for p in parts])

    return run(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, by a hash of their id, is held out of training."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC).cast("int").alias("predicted"),
                         "t.n_offending", "t.worst_start", "t.worst_score")
