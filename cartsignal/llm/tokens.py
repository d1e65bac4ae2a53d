"""Token ids of many texts, with a byte-level vocabulary file of the ``tokenizers`` library.

A byte-level tokenizer first splits a text into words and then encodes each word on its own. Texts repeat most of
their words, so each worker keeps the ids of the words it has met, and only new ones go through the tokenizer's
model. Texts are cut only where a word is sure to begin, so the result equals that of encoding whole texts. Whole
texts are encoded where a vocabulary has other rules, or a text holds one of its special tokens.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from cartsignal.llm.text import BYTE_VALUES, Spans, groups, texts

#: A worker keeps so many words; each takes about 30 bytes. Later ones are encoded anew for each batch.
KEPT_WORDS = 1_500_000

#: Texts are best encoded in parts of about so many bytes; more takes more memory and is no faster.
SLICE_BYTES = 2 << 20

#: How byte-level tokenizers split a text into words.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: What a byte can be, as bits. A solid byte begins a character that is no white space: printable ASCII, or a
#: two-byte character from U+00C0.
_BLANK, _BREAK, _OTHER_SPACE, _LETTER, _MARK, _ASCII, _SOLID = (np.uint8(1 << i) for i in range(7))
_KINDS = np.zeros(256, dtype=np.uint8)
for _kind, _bytes in (
    (_BLANK, b" "),
    (_BREAK, b"\n"),
    (_OTHER_SPACE, b"\t\n\v\f\r"),
    (_LETTER, bytes(x for x in range(128) if chr(x).isalpha())),
    (_MARK, bytes(x for x in range(0x21, 0x7F) if not chr(x).isalnum())),
    (_ASCII, bytes(range(0x21, 0x7F))),
    (_SOLID, bytes([*range(0x21, 0x7F), *range(0xC3, 0xE0)])),
):
    _KINDS[list(_bytes)] |= _kind


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text, before a space, and between a letter and a mark or single line feed."""
    kinds = np.full(len(data) + 3, _BLANK, dtype=np.uint8)
    np.take(_KINDS, data, out=kinds[2:-1])
    earlier, before, here, after = kinds[:-3], kinds[1:-2], kinds[2:-1], kinds[3:]
    cut = (here & _BLANK) & (((after & _SOLID) >> 6) | ((before & _ASCII) >> 5))
    cut |= ((before & _LETTER) >> 3) & (((here & _MARK) >> 4) | ((here & _OTHER_SPACE) >> 2))
    cut |= ((earlier & _ASCII) >> 5) & ((before & _BREAK) >> 1) & ((here & _LETTER) >> 3)
    cut[offsets[:-1][offsets[:-1] < len(data)]] = 1
    return np.flatnonzero(cut.view(bool))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i], starts[i] + 1, ...``, ``lengths[i]`` of them, for each i in turn."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Encodes columns of texts; remembers the words it has met."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        says = json.loads(self.tokenizer.to_str())
        split = says["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex") is True and not split.get("add_prefix_space")
        self.by_word = plain and not says["normalizer"]
        self.special = "|".join(regex.escape(x["content"]) for x in says["added_tokens"])
        self.characters = _byte_characters()
        self.keys = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int32)
        self.lengths = np.zeros(0, dtype=np.int32)
        self.pool = np.zeros(0, dtype=np.uint32)

    def _ids(self, piece: bytes) -> list[int]:
        tokenize, characters = self.tokenizer.model.tokenize, self.characters
        words = [piece] if piece.isalpha() or piece[:1] == b" " and piece[1:].isalpha() else None
        if words is None:
            words = [x.encode() for x in _WORD.findall(piece.decode())]
        return [x.id for word in words for x in tokenize(word.decode("latin-1").translate(characters))]

    def _by_word(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, at = [], []
        for a, b in groups(offsets):
            lo, hi = offsets[a], offsets[b]
            if hi > lo:
                begins = _pieces(data[lo:hi], offsets[a : b + 1] - lo)
                keys.append(Spans(BYTE_VALUES[data[lo:hi]]).hash(begins, np.append(begins[1:], hi - lo)))
                at.append(begins + lo)
        if not keys:
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        at = np.concatenate(at)
        which, found = pd.factorize(np.concatenate(keys))
        first = np.empty(len(found), dtype=np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        order = np.argsort(found)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        found, first, which = found[order], first[order], rank[which]
        place = np.minimum(np.searchsorted(self.keys, found), max(len(self.keys) - 1, 0))
        known = self.keys[place] == found if len(self.keys) else np.zeros(len(found), dtype=bool)
        ends = np.append(at[1:], len(data))
        new = [self._ids(data[at[i] : ends[i]].tobytes()) for i in first[~known]]
        new_lengths = np.fromiter(map(len, new), dtype=np.int64, count=len(new))
        new_pool = np.fromiter((x for ids in new for x in ids), dtype=np.uint32, count=int(new_lengths.sum()))
        new_starts = len(self.pool) + np.cumsum(new_lengths) - new_lengths
        starts, lengths = np.empty(len(found), dtype=np.int64), np.empty(len(found), dtype=np.int64)
        pool = np.concatenate([self.pool, new_pool])
        starts[~known], lengths[~known] = new_starts, new_lengths
        if known.any():
            starts[known], lengths[known] = self.starts[place[known]], self.lengths[place[known]]
        if len(self.keys) + len(new) <= KEPT_WORDS:
            where = np.searchsorted(self.keys, found[~known])
            self.keys = np.insert(self.keys, where, found[~known])
            self.starts = np.insert(self.starts, where, new_starts)
            self.lengths = np.insert(self.lengths, where, new_lengths)
            self.pool = pool
        lengths = lengths[which]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return pool[ragged(starts[which], lengths)], total[np.searchsorted(at, offsets)]

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each followed by the id ``end``, and where each text's ids begin.

        A null text is an empty one.
        """
        column = column.fill_null("") if column.null_count else column
        whole = np.ones(len(column), dtype=bool)
        if self.by_word:
            whole[:] = False
            if self.special:
                whole = pc.match_substring_regex(column, self.special).to_numpy(zero_copy_only=False).astype(bool)
        if whole.any():
            found = self.tokenizer.encode_batch_fast(column.to_pylist(), add_special_tokens=False)
            offsets = np.cumsum([0, *(len(x.ids) for x in found)])
            ids = np.fromiter((i for x in found for i in x.ids), dtype=np.uint32, count=int(offsets[-1]))
        else:
            ids, offsets = self._by_word(*texts(column))
        return np.insert(ids, offsets[1:], np.uint32(end)), offsets + np.arange(len(offsets))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, made once."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
