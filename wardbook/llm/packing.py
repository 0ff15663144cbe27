"""Packing token sequences of documents into windows of equal capacity.

A document longer than a window fills whole windows; the rest of each
document is packed with the rests of others. Each group of rests is divided
by Karmarkar-Karp differencing: partial partitions are merged, the largest
part of one with the smallest of the other, always taking the two most uneven
next. That gives windows of nearly equal size. If the fullest is over
capacity, the group is divided again into more windows.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cache
from itertools import filterfalse, islice
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.tables import stored
from wardbook.llm.words import chunks
from wardbook.sources.tables import read_table

CAPACITY = 4096
END_OF_TEXT = 2
GROUP = 1024
REMEMBERED_WORDS = 400_000
# A-Z become a-z, and tabs and line breaks become spaces.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\r", bytes(range(97, 123)) + b"   ")

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


class WordTokenizer:
    """Encodes texts word by word with a public tokenizer that drops white space and case.

    Such a tokenizer gives a text the ids of its words, one word after
    another, so words met before need no second encoding.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch(words, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def _learn_letters(self, words: list[str]) -> None:
        """Learn words of letters only from one encoding: each ends at its only word-end token."""
        joined = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, "<u4")
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(words):
            return self._learn(words)
        data = ids.tobytes()
        stops = (4 * ends).tolist()
        self.known.update(zip(words, map(data.__getitem__, map(slice, [0, *stops], stops)), strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        split = [t.encode().translate(_PLAIN).decode().split(" ") for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            # Frequent words were met, and learned, first.
            self.known = dict(islice(self.known.items(), REMEMBERED_WORDS // 2))
        new = [*filterfalse(self.known.__contains__, set().union(*split))]
        stems = [w.rstrip(punctuation) for w in new]
        marked = [(w, stem, w[len(stem) :]) for w, stem in zip(new, stems, strict=True) if w != stem and stem.isalpha()]
        letters = {stem for stem in stems if stem.isalpha()}
        others = {w for w, stem in zip(new, stems, strict=True) if not stem.isalpha()}.union(tail for _, _, tail in marked)
        self._learn([*filterfalse(self.known.__contains__, others)])
        letters = [*filterfalse(self.known.__contains__, letters)]
        for start in range(0, len(letters), 2000):
            self._learn_letters(letters[start : start + 2000])
        for word, stem, tail in marked:
            self.known[word] = self.known[stem] + self.known[tail]
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker, with the words it remembers."""
    return WordTokenizer(path)


def _pieces(tokenizer_path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(texts), strict=True):
                    ids += end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at : at + 4 * capacity]
                        rows.append((doc_id, at // 4, len(piece) // 4, len(ids) // 4, piece))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.binary()], strict=True)],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])

    return run


def divide(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Karmarkar-Karp differencing into `windows` parts: each item's part, and the largest part's size."""
    parts = [np.concatenate([[size], np.zeros(windows - 1, np.int64)]) for size in sizes]
    merged: list[tuple[int, int, np.ndarray]] = []
    waiting = [(-int(size), i) for i, size in enumerate(sizes)]
    heapq.heapify(waiting)
    while len(waiting) > 1:
        (_, a), (_, b) = heapq.heappop(waiting), heapq.heappop(waiting)
        sums = parts[a] + parts[b][::-1]
        order = np.argsort(-sums, kind="stable")
        merged.append((a, b, order))
        parts.append(sums[order])
        parts[a] = parts[b] = None
        heapq.heappush(waiting, (int(sums[order[-1]] - sums[order[0]]), len(parts) - 1))
    places: dict[int, np.ndarray] = {len(parts) - 1: np.arange(windows)}
    for node in range(len(parts) - 1, len(sizes) - 1, -1):
        a, b, order = merged[node - len(sizes)]
        places[a] = np.empty(windows, np.int64)
        places[a][order] = places[node]
        places[b] = places[a][::-1]
        del places[node]
    return np.array([places[i][0] for i in range(len(sizes))]), int(parts[-1].max())


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, none over capacity: the count starts at the least possible and rises until all fit."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        own, largest = divide(sizes, windows)
        if largest <= capacity:
            return own
        windows += 1


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most `capacity` tokens.

    Returns a row for each piece: doc_id, start and length in its document's
    ids, doc_tokens, ids (little-endian 32-bit), sequence_id, offset and
    ids_crc32. A document's ids end with END_OF_TEXT,
    so a null or empty text is one token. Rows that repeat an id, or have none,
    are packed like others.
    """
    cut = docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_path, capacity), PIECES)
    pieces = stored(cut.withColumn("row", F.monotonically_increasing_id()), "token_pieces")
    whole = pieces.where(F.col("length") == capacity)
    rests = pieces.where(F.col("length") < capacity)
    groups = max(1, round(rests.count() / GROUP))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        rows["window"] = fill_windows(rows["length"].to_numpy(), capacity)
        rows["offset"] = rows.groupby("window")["length"].cumsum() - rows["length"]
        rows["sequence_id"] = rows["bin"] * (1 << 20) + rows["window"]
        return rows[["row", "sequence_id", "offset"]]

    binned = rests.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("bin"))
    placed = binned.groupBy("bin").applyInPandas(place, "row long, sequence_id long, offset long")
    alone = whole.withColumn("sequence_id", -1 - F.col("row")).withColumn("offset", F.lit(0).cast("long"))
    return rests.join(placed, "row").unionByName(alone).drop("row").withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every document lies in 4096-token sequences, and a checksum of the ids there.

    The tokenizer lies in the folder TOKENIZER_DIR by default.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(read_table(spark, root, "documents"), path)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
