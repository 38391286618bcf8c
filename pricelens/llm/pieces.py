"""Sampled SentencePiece encodings that decode to exactly the same text.

All ways to cut a text into vocabulary pieces form a lattice. Forward filtering
sums, for every position, the probability of all cuts up to it; backward
sampling then walks from the end and picks each piece in proportion to that
sum. The draws depend on the row's key only, so an encoding can be repeated on
any cluster. No piece has a space or line break after another character, so
the lattice falls apart into words, and each different word of a batch is
filtered once.

The vocabulary ranks its pieces but has no probabilities; a piece of rank r
gets a weight of ``1 / (r + RANK_OFFSET)``. Characters without a piece become
UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r" *[^ \n]+|\n| +")
_WORD_START = re.compile(r"(?<=[^ \n])[ \n]")
RANK_OFFSET = 10.0
SEED = 7
BATCH_CHARACTERS = 1_000_000
_TOP = 45
#: Conditional probabilities are counted in this many parts.
_SHARES = 2.0 ** 30
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_END = np.uint64(0x110000)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, with plain spaces; ``None`` for control pieces. ``byte_ids`` are the ids of the 256 bytes."""

    pieces: tuple[str | None, ...]
    byte_ids: tuple[int, ...]

    @cached_property
    def decoded(self) -> list[bytes]:
        table = [(p or "").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            table[i] = bytes([value])
        return table

    @cached_property
    def prefixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all beginnings of pieces, sorted, the id of the piece that is one (or -1), and where each top part begins."""
        found: dict[int, int] = {}
        for i, piece in enumerate(self.pieces):
            value = 0
            for n, c in enumerate(piece or "", 1):
                value = (value + ord(c)) * int(_BASE) % 2 ** 64
                found[value] = i if n == len(piece) else found.get(value, -1)
        hashes = np.array(sorted(found), np.uint64)
        tops = np.arange(1 << (64 - _TOP), dtype=np.uint64) << np.uint64(_TOP)
        return np.append(hashes, 2 ** 64 - 1), np.array([found[int(h)] for h in hashes] + [-1], np.int32), np.searchsorted(hashes, tops).astype(np.int32)

    @cached_property
    def weights(self) -> np.ndarray:
        """Log weight by piece id; the last one is that of a character without a piece."""
        return -np.log(np.arange(len(self.pieces) + 1) + RANK_OFFSET)

    def find(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes begin a piece, and the piece ids (or -1)."""
        hashes, ids, tops = self.prefixes
        place = tops[value >> np.uint64(_TOP)]
        low = np.flatnonzero(hashes[place] < value)
        while low.size:
            place[low] += 1
            low = low[hashes[place[low]] < value[low]]
        same = np.flatnonzero(hashes[place] == value)
        return same, ids[place[same]]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte pieces; by default the one in the folder ``TOKENIZER_DIR``."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    return Vocabulary(
        tuple(None if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) else model.id_to_piece(i).replace("▁", " ") for i in ids),
        tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)))


@dataclass(frozen=True)
class _Lattice:
    """Edges grouped by the node that they lead to. ``piece`` is an id, or ``-1 - c`` for a code point c without a piece."""

    start: np.ndarray
    piece: np.ndarray
    total: np.ndarray
    first: np.ndarray
    before: np.ndarray
    after: np.ndarray


def _filtered_lattice(codes: np.ndarray, begins: np.ndarray, vocabulary: Vocabulary) -> _Lattice:
    """Lattice of words laid out in ``codes``, each followed by a mark, with the edges' conditional probabilities."""
    at, value, length = np.flatnonzero(codes != _WORD_END), np.uint64(0), 1
    starts, ends, pieces = [], [], []
    while at.size:
        value = (value + codes[at + length - 1]) * _BASE
        known, piece = vocabulary.find(value)
        whole = piece >= 0
        begin = at[known[whole]]
        if length == 1:
            lone = np.setdiff1d(at, begin, assume_unique=True)
            starts.append(lone), ends.append(lone + 1), pieces.append(-1 - codes[lone].astype(np.int32))
        starts.append(begin), ends.append(begin + length), pieces.append(piece[whole])
        at, value, length = at[known], value[known], length + 1
    start, end, piece = map(np.concatenate, (starts, ends, pieces))
    depth = np.arange(len(codes)) - np.repeat(begins, np.diff(np.append(begins, len(codes))))
    order = np.argsort(depth[end] * len(codes) + end, kind="stable")
    start, end, piece = start[order], end[order], piece[order]
    weight = vocabulary.weights[np.maximum(piece, -1)]

    new = np.flatnonzero(np.diff(end, prepend=-1))
    sizes, node = np.diff(np.append(new, len(end))), end[new]
    filtered = np.zeros(len(codes))
    levels = np.flatnonzero(np.diff(depth[node], prepend=-1))
    for low, high in zip(levels.tolist(), [*levels[1:].tolist(), len(new)]):
        edges = slice(new[low], new[high] if high < len(new) else len(end))
        arriving, groups = filtered[start[edges]] + weight[edges], new[low:high] - new[low]
        top = np.maximum.reduceat(arriving, groups)
        filtered[node[low:high]] = top + np.log(np.add.reduceat(np.exp(arriving - np.repeat(top, sizes[low:high])), groups))
    # Whole numbers add up without rounding, so that a draw does not depend on the other words of the batch.
    total = np.cumsum(np.rint(np.exp(filtered[start] + weight - filtered[end]) * _SHARES))
    first, before, after = np.zeros(len(codes), np.int64), np.zeros(len(codes)), np.zeros(len(codes))
    first[node], after[node] = new, total[new + sizes - 1]
    before[node] = np.append(0.0, total)[new]
    return _Lattice(start, piece, total, first, before, after)


def _uniform(state: np.ndarray) -> np.ndarray:
    state = (state ^ (state >> np.uint64(30))) * _MIX[0]
    state = (state ^ (state >> np.uint64(27))) * _MIX[1]
    return ((state ^ (state >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


def _sample(lattice: _Lattice, begin: np.ndarray, end: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all words one after another, and how many each word has. Walks all words back at once."""
    count, node, active, steps = np.zeros(len(end), np.int64), end, np.arange(len(end)), []
    while active.size:
        target = lattice.before[node] + 1 + np.floor(_uniform(state) * (lattice.after[node] - lattice.before[node]))
        edge = lattice.first[node]
        late = np.flatnonzero(lattice.total[edge] < target)
        while late.size:
            edge[late] += 1
            late = late[lattice.total[edge[late]] < target[late]]
        steps.append((active, lattice.piece[edge]))
        count[active] += 1
        node, state = lattice.start[edge], state + _BASE
        on = node != begin[active]
        active, node, state = active[on], node[on], state[on]
    last, pieces = np.cumsum(count) - 1, np.empty(int(count.sum()), np.int64)
    for i, (words, piece) in enumerate(steps):
        pieces[last[words] - i] = piece
    return pieces, count


def _with_bytes(pieces: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace code points without a piece by their bytes; also returns how many ids each entry became."""
    lone = np.flatnonzero(pieces < 0)
    points, which = np.unique(-1 - pieces[lone], return_inverse=True)
    spelled = [[vocabulary.byte_ids[b] for b in chr(p).encode("utf-8", "surrogatepass")] for p in points.tolist()]
    width = np.ones(len(pieces), np.int64)
    width[lone] = np.array([len(s) for s in spelled], np.int64)[which] if len(lone) else 1
    ids, at = np.repeat(pieces, width), np.cumsum(width) - width
    for place in range(4):
        some = np.array([len(s) > place for s in spelled], bool)[which] if len(lone) else np.zeros(0, bool)
        ids[at[lone[some]] + place] = np.array([s[place] if len(s) > place else 0 for s in spelled], np.int64)[which[some]]
    return ids.astype(np.int32), width


def encode_texts(keys: list, texts: list[str], vocabulary: Vocabulary, seed: int = SEED, first: int = 0) -> list[np.ndarray]:
    """One sampled encoding of each text; equal keys and texts give equal encodings.

    ``first`` is the number of words that stand before each text, if it is part of a longer one.
    """
    words = [WORD.findall(t) for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    index = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
    if not index:
        return [np.zeros(0, np.int32)] * len(texts)
    lengths = np.fromiter(map(len, index), np.int64, len(index))
    ends = np.cumsum(lengths + 1) - 1
    begins = ends - lengths
    codes = np.full(ends[-1] + 1, _WORD_END)
    codes[np.arange(lengths.sum()) + np.repeat(np.arange(len(index)), lengths)] = np.frombuffer(
        "".join(index).encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.fromiter(map(index.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
    key = np.array([xxhash.xxh64_intdigest(str(k), seed) for k in keys], np.uint64)
    place = first + np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    state = np.repeat(key, sizes) + (place.astype(np.uint64) + np.uint64(1)) * _MIX[1]
    pieces, count = _sample(_filtered_lattice(codes, begins, vocabulary), begins[word], ends[word], state)
    ids, width = _with_bytes(pieces, vocabulary)
    per_word = np.add.reduceat(width, np.cumsum(count) - count)
    ends_at = np.append(0, np.cumsum(per_word))[np.append(0, np.cumsum(sizes))]
    return [ids[a:b] for a, b in zip(ends_at[:-1].tolist(), ends_at[1:].tolist())]


def encode_long_text(key, text: str, vocabulary: Vocabulary, seed: int = SEED, size: int = BATCH_CHARACTERS) -> np.ndarray:
    """The same encoding as by ``encode_texts``, worked out for about ``size`` characters at a time."""
    found, at, words = [], 0, 0
    while at < len(text):
        cut = _WORD_START.search(text, at + size)
        part = text[at:cut.start() if cut else len(text)]
        found += encode_texts([key], [part], vocabulary, seed, words)
        at, words = at + len(part), words + sum(1 for _ in WORD.finditer(part))
    return np.concatenate(found) if found else np.zeros(0, np.int32)


def decode_ids(ids, vocabulary: Vocabulary) -> str:
    return b"".join(map(vocabulary.decoded.__getitem__, ids)).decode("utf-8", "surrogatepass")


def sample_pieces(key: Column, text: Column, vocabulary: Vocabulary, seed: int = SEED) -> Column:
    """Piece ids of each whole text, drawn by ``key``; null for a null text.

    Rows with the same key and text get the same ids.
    """
    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for keys, texts in batches:
            for part in _parts(texts):
                rows = list(zip(keys.iloc[part], texts.iloc[part]))
                short = encode_texts([k for k, _ in rows], [t if len(t) <= BATCH_CHARACTERS else "" for _, t in rows], vocabulary, seed)
                yield pd.Series([ids if len(t) <= BATCH_CHARACTERS else encode_long_text(k, t, vocabulary, seed)
                                 for ids, (k, t) in zip(short, rows)], dtype=object)

    return F.when(text.isNotNull(), encode(key.cast("string"), F.coalesce(text, F.lit(""))))


def _parts(texts: pd.Series) -> list[slice]:
    """Cut a batch so that the lattice and the encodings held at once stay small."""
    group = (texts.str.len().cumsum() // BATCH_CHARACTERS).to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that was encoded; null for null."""
    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda a: None if a is None else decode_ids(a.tolist(), vocabulary))

    return decode(ids)
