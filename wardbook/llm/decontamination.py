"""Benchmark passages inside documents, found by the five-word shingles they share with an item.

A passage that is similar enough to an item lacks at most a fifth of the
item's shingles. So the rarest shingles of each item are listed, just more than
a fifth of them: every such passage holds one, wherever it was edited. Each
place where a document has a listed shingle proposes a run of words, and the
weighted similarity of the full shingle counts decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.words import shingles, slices, split_words
from wardbook.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
# A pass over the documents looks for items of at most about this many bytes together.
PASS_BYTES = 32 << 20

MATCHES = "array<struct<item_id long, start_word long, n_words long, similarity double>>"


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all shingles, each counted as often as it occurs."""
    values, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    first, second = np.bincount(codes[: len(a)], minlength=len(values)), np.bincount(codes[len(a) :], minlength=len(values))
    return float(np.minimum(first, second).sum() / max(1, np.maximum(first, second).sum()))


def telling_shingles(own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of an item's rarest shingles: more than a passage may lack, each value with all its places."""
    order = np.lexsort((own, counts))
    least = int((1 - SIMILARITY) * len(own) + 1e-9) + 1
    return order[: least + np.count_nonzero(own[order[least:]] == own[order[least - 1]])]


class Benchmark:
    """Searchable benchmark items. Items of fewer than SHINGLE words have no shingle and are left out."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = split_words(pa.array(texts, pa.string()))
        runs, bounds = shingles(words.hashes(), words.bounds, SHINGLE)
        self.ids, self.sizes = ids, np.diff(words.bounds)
        self.shingles = [runs[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        _, codes, counts = np.unique(runs, return_inverse=True, return_counts=True)
        counts = counts[codes]
        none = np.empty(0, np.int64)
        listed = [telling_shingles(self.shingles[i], counts[bounds[i] : bounds[i + 1]]) if self.sizes[i] >= SHINGLE else none
                  for i in range(len(ids))]
        items = np.repeat(np.arange(len(ids)), [len(x) for x in listed])
        offsets = np.concatenate([none, *listed])
        keys = runs[bounds[items] + offsets]
        order = np.argsort(keys, kind="stable")
        self.items, self.offsets = items[order], offsets[order]
        self.keys, starts = np.unique(keys[order], return_index=True)
        self.starts = np.append(starts, len(keys))
        # Most shingles of a document are told from listed ones by their first bits.
        self.shift = np.uint64(64 - max(16, len(keys).bit_length() + 4))
        self.prefixes = np.zeros(1 << (64 - int(self.shift)), bool)
        self.prefixes[self.keys >> self.shift] = True

    def _candidates(self, runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct rows (text, item, first word in the text) of the places proposed by listed shingles."""
        at = np.flatnonzero(self.prefixes[runs >> self.shift])
        key = np.searchsorted(self.keys, runs[at])
        known = np.append(self.keys, np.uint64(0))[key] == runs[at]
        at, key = at[known & (key < len(self.keys))], key[known & (key < len(self.keys))]
        counts = self.starts[key + 1] - self.starts[key]
        place = np.repeat(at, counts)
        entry = np.repeat(self.starts[key] - np.cumsum(counts) + counts, counts) + np.arange(len(place))
        text = np.searchsorted(bounds, place, "right") - 1
        return np.unique(np.stack([text, self.items[entry], place - bounds[text] - self.offsets[entry]], axis=1), axis=0)

    def _stretched(self, runs: np.ndarray, item: int, start: int) -> tuple[int, int]:
        """Where the item begins and ends near `start` if words were added or left out inside it."""
        size, slack = int(self.sizes[item]), int(self.sizes[item]) // 4
        low = max(start - slack, 0)
        near = runs[low : max(start + size + slack, 0)]
        values, offsets, counts = np.unique(self.shingles[item], return_index=True, return_counts=True)
        at = np.minimum(np.searchsorted(values, near), len(values) - 1)
        same = np.flatnonzero((values[at] == near) & (counts[at] == 1))
        offset = offsets[at[same]]
        begin = same + low - offset
        close = np.abs(begin - start) <= slack
        if not close.any():
            return start, start + size
        offset, begin = offset[close], begin[close]
        return int(begin[np.argmin(offset)]), int(begin[np.argmax(offset)]) + size

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the places that match an item, best first where they overlap."""
        words = split_words(texts)
        runs, bounds = shingles(words.hashes(), words.bounds, SHINGLE)
        sizes = np.diff(words.bounds)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        scored = set()
        for own, item, start in self._candidates(runs, bounds).tolist():
            text = runs[bounds[own] : bounds[own + 1]]
            for begin, end in {(start, start + int(self.sizes[item])), self._stretched(text, item, start)}:
                first, last = max(begin, 0), min(end, int(sizes[own]))
                if last - first < SHINGLE:
                    continue
                similarity = weighted_similarity(text[first : last - SHINGLE + 1], self.shingles[item])
                if similarity >= SIMILARITY:
                    scored.add((-similarity, first, last - first, own, item))
        for worse, first, size, own, item in sorted(scored):
            if all(m["item_id"] != self.ids[item] or first >= m["start_word"] + m["n_words"]
                   or first + size <= m["start_word"] for m in out[own]):
                out[own].append({"item_id": self.ids[item], "start_word": first, "n_words": size, "similarity": -worse})
        return out


def _search(text: str | Column, known: Benchmark) -> Column:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start_word", pa.int64()), ("n_words", pa.int64()),
                               ("similarity", pa.float64())]))

    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array(known.matches(texts.slice(*span)), kind) for span in slices(texts)])

    return search(text)


def benchmark_passages(text: str | Column, benchmark: DataFrame) -> Column:
    """An array of the benchmark passages in each whole text: item_id, start_word, n_words and similarity.

    A passage is a run of words whose five-word shingles agree with an item's
    by SIMILARITY or more; A-Z count as a-z. The items (item_id, text) are
    sent to the tasks in parts of bounded size, one search for each part.
    Null and empty texts, on either side, match nothing.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    columns = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow().to_pydict()
        columns.append(_search(text, Benchmark(rows["item_id"], rows["text"])))
    return F.concat(*columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage in a document: where it stands and how similar it is."""
    found = benchmark_passages("text", read_table(spark, root, "benchmark"))
    docs = read_table(spark, root, "documents").select("doc_id", found.alias("found"))
    return docs.select("doc_id", F.inline("found"))
