"""Quality rules on repetition: how much of a text lies inside repeated word runs and lines.

Rolling hashes of several run lengths mark every run of words that occurs
twice or more in the same text. The rules look at the share of word
characters inside marked runs, and inside lines equal to an earlier line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.words import Words, mix, shingles, slices, split_words
from wardbook.sources.tables import read_table

# Words per run, and the share of word characters that repeated runs may cover.
RUN_LIMITS = {5: 0.45, 7: 0.42, 10: 0.40}
LINE_LIMIT = 0.40
MIN_WORDS = 50
REPEAT_PERCENT = 50

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    + ", ".join(f"run{n}_share double" for n in RUN_LIMITS)
    + ", line_share double, base_failed boolean, kept boolean"
)

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_NEWLINE = np.ones(256, bool)
_NEWLINE[10] = False


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once."""
    ordered = np.sort(keys)
    return np.isin(keys, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))


def covered_words(hashes: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a run of n words that occurs twice or more in their text, the first time included."""
    runs, run_bounds = shingles(hashes, bounds, n)
    counts = np.diff(run_bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    repeated = np.flatnonzero(_repeated(runs ^ mix(text.astype(np.uint64))))
    at = repeated - run_bounds[text[repeated]] + bounds[text[repeated]]
    edges = np.zeros(len(hashes) + n + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + n, -1)
    return np.cumsum(edges)[: len(hashes)] > 0


def _later_copies(lines: Words, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Of lines that hold a word: which equal an earlier line of their text, and the text of each."""
    held = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    text = lines.text_of_word()
    keys = lines.hashes(exact=True) ^ mix(text.astype(np.uint64))
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return held & ~first, text


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    hashes, bounds = words.hashes(exact=True), words.bounds
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    chars = points[words.ends] - points[words.starts]
    lines = split_words(texts, _NEWLINE)
    copies, line_text = _later_copies(lines, words)
    word_points = np.concatenate([[0], np.cumsum(chars)])
    line_chars = (word_points[np.searchsorted(words.starts, lines.ends)]
                  - word_points[np.searchsorted(words.starts, lines.starts)])
    n_words, word_chars = np.diff(bounds), _totals(chars, bounds)
    share = np.maximum(word_chars, 1)
    out = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _totals(_SYMBOLS[words.data], words.text_starts),
        "n_dup_lines": np.bincount(line_text[copies], minlength=len(texts)),
        "n_repeat_words": _totals(covered_words(hashes, bounds, 3), bounds),
    }
    for n in RUN_LIMITS:
        out[f"run{n}_share"] = _totals(chars * covered_words(hashes, bounds, n), bounds) / share
    out["line_share"] = np.bincount(line_text[copies], line_chars[copies], len(texts)) / share
    out["base_failed"] = (n_words < MIN_WORDS) | (100 * out["n_repeat_words"] > REPEAT_PERCENT * n_words)
    out["kept"] = ~out["base_failed"] & (out["line_share"] <= LINE_LIMIT)
    for n, limit in RUN_LIMITS.items():
        out["kept"] &= out[f"run{n}_share"] <= limit
    return out


def repetition(text: str | Column) -> Column:
    """A struct of measures of the whole text, with the rules' verdict `kept`.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in runs of
    three that occur twice or more), the shares of word characters in longer
    repeated runs and in repeated lines, base_failed (too short, or mostly
    repeated) and kept. A null or empty text counts no words and is not kept.
    """

    @F.arrow_udf(MEASURES)
    def measure(texts: pa.Array) -> pa.Array:
        parts = []
        for start, length in slices(texts):
            found = _measure(texts.slice(start, length))
            parts.append(pa.StructArray.from_arrays([pa.array(v) for v in found.values()], list(found)))
        return pa.concat_arrays(parts)

    return measure(text)


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", repetition("text").alias("found")).select("doc_id", "found.*")
