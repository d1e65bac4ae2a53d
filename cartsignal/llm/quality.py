"""Rule-based text quality: how much of a document repeats itself.

One pass over each text finds its words, hashes every n-gram of several lengths with a rolling hash, and measures
the share of characters that lie in repeated n-grams and repeated lines. Documents above any limit are rejected.
No row leaves its task, so the cost is one scan.

Defined cases: a null or blank text has no words and fails; all rows are judged on their own, so repeated rows get
equal results; columns of the input are kept as they are, except those named like the results, which are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.text import BYTE_VALUES, Spans, Words, groups, texts

#: Largest share of characters in repeated n-grams, by n, and in repeated lines (published limits for web text).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

#: Characters that mark code, markup or junk when frequent.
SYMBOLS = b"#*$%&|<>"

SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
    "ngram_share: double, line_share: double, base_failed: boolean, kept: boolean>"
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks: the key occurs more than once; the key occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, again = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, again


def _covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``width`` words that begins at one of ``starts``."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + width, minlength=n + 1)[: n + 1]
    return np.cumsum(steps)[:n] > 0


def _measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    n = len(offsets) - 1
    prefix = lambda mask: np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    words = Words(data, offsets)
    first, n_words = words.first, np.diff(words.first)
    letters = prefix((data & 0xC0) != 0x80)
    chars = letters[words.ends] - letters[words.starts]
    per_doc = lambda values: np.diff(prefix(values)[first])
    doc = np.repeat(np.arange(n, dtype=np.uint64), n_words)
    spans = Spans(BYTE_VALUES[data])
    hashes = spans.hash(words.starts, words.ends)
    grams = Spans(hashes)
    own = (doc + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)

    def windows(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = grams.hash_all(width)
        at = np.flatnonzero(doc[: len(keys)] == doc[width - 1 :][: len(keys)]) if len(keys) else np.zeros(0, np.int64)
        return at, *_repeated(keys[at] ^ own[at])

    at, twice, _ = windows(3)
    out = {
        "n_words": n_words,
        "word_chars": per_doc(chars),
        "n_symbols": np.diff(prefix(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8)))[offsets]),
        "n_repeat_words": per_doc(_covered(at[twice], 3, len(doc))),
    }
    total = np.maximum(out["word_chars"], 1)
    over = np.zeros(n, dtype=bool)
    worst = np.zeros(n)
    for width, limit in NGRAM_LIMITS.items():
        at, _, again = windows(width)
        share = per_doc(chars * _covered(at[again], width, len(doc))) / total
        over |= share > limit
        worst = np.maximum(worst, share)

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts, len(data))[1:]
    ends = ends - (data[ends - 1] == 10)
    ends = np.maximum(ends, starts)
    of = np.searchsorted(offsets, starts, side="right") - 1
    begun = prefix(np.bincount(words.starts, minlength=len(data)) > 0)
    full = begun[ends] > begun[starts]
    starts, ends, of = starts[full], ends[full], of[full]
    _, again = _repeated(spans.hash(starts, ends) ^ (of.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    out["n_dup_lines"] = np.bincount(of[again], minlength=n)
    inside = prefix(np.bincount(words.starts, chars, minlength=len(data)).astype(np.int64))
    line_share = np.bincount(of[again], (inside[ends] - inside[starts])[again], minlength=n) / total
    failed = (n_words < 50) | (100 * out["n_repeat_words"] > 50 * n_words)
    return out | {
        "ngram_share": worst,
        "line_share": line_share,
        "base_failed": failed,
        "kept": ~(failed | over | (line_share > LINE_LIMIT)),
    }


def measure(column: pa.Array) -> pa.Array:
    """One struct of measures for each text."""
    data, offsets = texts(column)
    parts = [_measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in groups(offsets)]
    names = [*COUNTS, "ngram_share", "line_share", "base_failed", "kept"]
    kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
    arrays = [
        pa.array(np.concatenate([p[k] for p in parts]) if parts else [], type=kind)
        for k, kind in zip(names, kinds, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, names)


def with_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measures and the verdict ``kept``."""

    @F.arrow_udf(SCHEMA)
    def measured(column: pa.Array) -> pa.Array:
        return measure(column)

    names = [*COUNTS, "ngram_share", "line_share", "base_failed", "kept"]
    out = docs.withColumn("_quality", measured(F.col(text)))
    return out.withColumns({k: F.col("_quality")[k] for k in names}).drop("_quality")
