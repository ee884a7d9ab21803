"""SentencePiece encoding with seeded merge-dropout, and decoding.

Byte-pair encoding takes the best candidate merge from an agenda until none is
left. Here a keyed hash skips some candidates, so a text gets segmentations
that vary with the seed but decode to the same text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, functions as F

SPACE = "▁"
_LITERAL = "\0" + SPACE  # the sign itself in a text: no piece, so it becomes bytes
_MASK, _ODD = (1 << 64) - 1, 0x9E3779B97F4A7C15
# pieces never reach from a word over the space behind it or hold a line break, so words are independent
_WORD = re.compile(r"\n| *[^ \n]+| +")
_LONG, _TOGETHER = 32, 8192  # words of up to so many characters go together, so many at a time to stay in the cache
_CHECKED = 1 << 16  # occurrences whose merges are looked at together


@dataclass(frozen=True)
class PieceVocabulary:
    """Piece ids and merge ranks, the ids of single bytes, and the bytes of every id.

    ``characters`` has the id of each code point that is a piece, else -1.
    ``pairs`` holds every two pieces that merge, as ``left << 32 | right`` in
    ascending order, and ``merges`` the rank of what they make.
    """

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    written: list[bytes]
    by_rank: np.ndarray
    characters: np.ndarray
    pairs: np.ndarray
    merges: np.ndarray


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> PieceVocabulary:
    """Read a SentencePiece BPE model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, byte_ids, written = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte = int(piece[1:-1], 16)
            byte_ids[byte] = i
            written.append(bytes([byte]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            written.append(b"")
        else:
            ids[piece] = i
            written.append(piece.replace(SPACE, " ").encode())
    in_order = sorted(ids, key=lambda p: -model.get_score(ids[p]))
    characters = np.full(0x110000, -1, dtype=np.int32)
    for piece, i in ids.items():
        if len(piece) == 1:
            characters[ord(piece)] = i
    characters[ord(" ")], characters[ord(SPACE)] = characters[ord(SPACE)], -1
    made = sorted((ids[p[:at]] << 32 | ids[p[at:]], r) for r, p in enumerate(in_order)
                  for at in range(1, len(p)) if p[:at] in ids and p[at:] in ids)
    pairs, merges = np.array(made, dtype=np.int64).reshape(-1, 2).T
    return PieceVocabulary(ids, {p: r for r, p in enumerate(in_order)}, byte_ids, written,
                           np.array([ids[p] for p in in_order], dtype=np.int32), characters, pairs.copy(), merges.astype(np.int32))


def segment(word: str, known: PieceVocabulary, dropout: float = 0.0, key: int = 0, made: list[int] | None = None) -> list[int]:
    """Piece ids of one word. Each merge that comes up on the agenda, a heap of
    ranks, is skipped for good if the hash of ``key``, its place and its piece
    falls below ``dropout``. ``made`` receives place and rank of the others."""
    parts = [SPACE if c == " " else _LITERAL if c == SPACE else c for c in word]
    count, ranks, limit = len(parts), known.ranks, int(dropout * 2**32)
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    agenda = [(ranks[pair], i, pair) for i in range(count - 1) if (pair := parts[i] + parts[i + 1]) in ranks]
    heapify(agenda)
    while agenda:
        rank, i, merged = heappop(agenda)
        j = after[i]
        if not parts[i] or j >= count or parts[i] + parts[j] != merged:
            continue  # one of the two has been merged meanwhile
        if ((key ^ (i << 32 | rank)) * _ODD & _MASK) >> 32 < limit:
            continue
        if made is not None:
            made.append(i << 32 | rank)
        parts[i], parts[j] = merged, ""
        after[i] = k = after[j]
        if k < count:
            before[k] = i
            if (pair := merged + parts[k]) in ranks:
                heappush(agenda, (ranks[pair], i, pair))
        if (h := before[i]) >= 0 and (pair := parts[h] + merged) in ranks:
            heappush(agenda, (ranks[pair], h, pair))
    out = []
    for part in filter(None, parts):
        piece = known.ids.get(part)
        out += [piece] if piece is not None else [known.byte_ids[b] for b in (SPACE if part == _LITERAL else part).encode()]
    return out


def _skips(keys: np.ndarray, merges: np.ndarray, limit: np.uint64) -> np.ndarray:
    return (keys ^ merges) * np.uint64(_ODD) >> np.uint64(32) < limit


@dataclass
class Segmented:
    """Piece ids of many words in one array; word ``i`` has ``sizes[i]`` of them from ``starts[i]``.

    ``merges`` holds place and rank of every merge made, and ``merged`` the word it belongs to.
    """

    starts: np.ndarray
    sizes: np.ndarray
    pieces: np.ndarray
    merges: np.ndarray
    merged: np.ndarray


def segment_all(words: list[str], known: PieceVocabulary, dropout: float, keys: np.ndarray) -> Segmented:
    """:func:`segment` for many words.

    All agendas advance together: in each round every word takes its best
    candidate merge, until none has one left. Very long words and those with
    unknown characters go one by one.
    """
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts, sizes, done, total = np.zeros_like(lengths), np.zeros_like(lengths), [], 0
    merges, merged = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    never, limit = np.int32(len(known.by_rank)), np.uint64(int(dropout * 2**32))

    def keep(which: np.ndarray, size: np.ndarray, pieces: np.ndarray) -> None:
        nonlocal total
        starts[which], sizes[which] = total + np.cumsum(size) - size, size
        done.append(pieces)
        total += len(pieces)

    single = np.flatnonzero(lengths > _LONG).tolist()
    for shortest, longest in ((0, 6), (6, 9), (9, 12), (12, 16), (16, _LONG)):
        group = np.flatnonzero((lengths > shortest) & (lengths <= longest))
        for chosen in np.split(group, range(_TOGETHER, len(group), _TOGETHER)):
            if not len(chosen):
                continue
            width = longest + 2  # room for the neighbours of the last piece, which merge with nothing
            points = np.frombuffer("".join([words[i].ljust(width, "\0") for i in chosen]).encode("utf-32-le"), dtype="<u4").reshape(-1, width)
            inside = np.arange(width) < lengths[chosen, None]
            pieces = np.where(inside, known.characters[points], -1)
            plain = ((pieces >= 0) == inside).all(axis=1)
            single += chosen[~plain].tolist()
            chosen, pieces = chosen[plain], pieces[plain]
            result, row_of, key = pieces.copy(), np.arange(len(chosen)), keys[chosen]
            after = np.tile(np.arange(1, width + 1, dtype=np.int16), (len(chosen), 1))
            before = after - 2

            def rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
                pair = left.astype(np.int64) << 32 | right
                at = np.searchsorted(known.pairs, pair).clip(max=len(known.pairs) - 1)
                return np.where((left >= 0) & (right >= 0) & (known.pairs[at] == pair), known.merges[at], never)

            agenda = np.full(pieces.shape, never, dtype=np.int32)
            agenda[:, :-1] = rank(pieces[:, :-1], pieces[:, 1:])
            while len(agenda):
                i = agenda.argmin(axis=1)
                row = np.arange(len(agenda))
                best = agenda[row, i]
                open_ = best < never
                if not open_.all():
                    result[row_of[~open_]] = pieces[~open_]
                    agenda, pieces, after, before, row_of, key = (x[open_] for x in (agenda, pieces, after, before, row_of, key))
                    continue
                merge = i.astype(np.uint64) << np.uint64(32) | best.astype(np.uint64)
                skipped = _skips(key, merge, limit)
                agenda[row[skipped], i[skipped]] = never
                merges.append(merge[~skipped])
                merged.append(chosen[row_of[~skipped]])
                row, i, best = row[~skipped], i[~skipped], best[~skipped]
                j = after[row, i]
                k, h = after[row, j], before[row, i]
                made = known.by_rank[best]
                pieces[row, i], pieces[row, j], agenda[row, j] = made, -1, never
                after[row, i], before[row, k] = k, i
                agenda[row, i] = rank(made, pieces[row, k])
                has = h >= 0
                agenda[row[has], h[has]] = rank(pieces[row[has], h[has]], made[has])
            keep(chosen, (result >= 0).sum(axis=1), result[result >= 0])
    for i in single:
        made_here: list[int] = []
        ids = segment(words[i], known, dropout, int(keys[i]), made_here)
        keep(np.array([i]), np.array([len(ids)]), np.array(ids, dtype=np.int32))
        merges.append(np.array(made_here, dtype=np.uint64))
        merged.append(np.full(len(made_here), i))
    return Segmented(starts, sizes, np.concatenate([np.empty(0, np.int32), *done]), np.concatenate(merges), np.concatenate(merged))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread neighbouring numbers over all 64 bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _skipping(which: np.ndarray, key: np.ndarray, found: Segmented, limit: np.uint64) -> np.ndarray:
    """Places of the occurrences, of words ``which``, whose keys skip a merge that ``found`` makes."""
    merges = found.merges[np.argsort(found.merged, kind="stable")]
    counts = np.bincount(found.merged, minlength=len(found.sizes))
    starts, out = np.cumsum(counts) - counts, [np.empty(0, np.int64)]
    for at in range(0, len(which), _CHECKED):
        count = counts[which[at:at + _CHECKED]]
        place = np.repeat(starts[which[at:at + _CHECKED]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        skipped = _skips(np.repeat(key[at:at + _CHECKED], count), merges[place], limit)
        out.append(at + np.unique(np.repeat(np.arange(len(count)), count)[skipped]))
    return np.concatenate(out)


def encode(texts: list[str | None], known: PieceVocabulary, dropout: float, seed: int,
           documents: list[str | None] | None = None) -> list[np.ndarray | None]:
    """Piece ids of each text.

    Every occurrence of a word has its own key, made of the document, its place
    there and the seed. Distinct words are segmented once without dropout; the
    occurrences whose keys skip none of those merges share the result, and each
    of the others is segmented for itself.
    """
    words: list[str] = []
    ends, keys = [0], [np.empty(0, np.uint64)]
    for text, document in zip(texts, documents or [None] * len(texts)):
        words += _WORD.findall(" " + text) if text else []
        start = np.uint64(xxhash.xxh64_intdigest(text or "", xxhash.xxh64_intdigest(document or "", seed)))
        keys.append(_mixed(np.arange(len(words) - ends[-1], dtype=np.uint64) * np.uint64(_ODD) + start))
        ends.append(len(words))
    key = np.concatenate(keys)
    which, distinct = pd.factorize(np.array([*words, None], dtype=object)[:-1])
    found = segment_all(distinct.tolist(), known, 0.0, np.zeros(len(distinct), np.uint64))
    own = _skipping(which, key, found, np.uint64(int(dropout * 2**32)))
    varied = segment_all([words[i] for i in own.tolist()], known, dropout, key[own])
    which[own] = len(distinct) + np.arange(len(own))
    starts = np.concatenate([found.starts, varied.starts + len(found.pieces)])
    sizes, pieces = np.concatenate([found.sizes, varied.sizes]), np.concatenate([found.pieces, varied.pieces])
    out: list[np.ndarray | None] = []
    for text, start, end in zip(texts, ends, ends[1:]):
        at = which[start:end]
        size = sizes[at]
        shift = np.repeat(starts[at] - np.cumsum(size) + size, size)
        out.append(None if text is None else pieces[shift + np.arange(len(shift))])
    return out


def encoded(text: Column, model_file: str, dropout: float = 0.1, seed: int = 0, batch: int = 1000,
            document: Column | None = None) -> Column:
    """Piece ids of the whole text; null for a null text, no ids for an empty one.

    The result depends only on the text, the seed and ``document``, an id that
    gives copies of a text segmentations of their own. ``dropout`` 0 gives the
    model's own encoding. ``model_file`` must be readable on the executors.
    """

    @F.pandas_udf("array<int>")
    def ids(series: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for _, found in _encoded_batches(series, model_file, dropout, seed, batch):
            yield pd.Series(found, dtype=object)

    return ids(text, _name(document))


def _name(document: Column | None) -> Column:
    return F.lit("") if document is None else F.coalesce(document.cast("string"), F.lit(""))


def _encoded_batches(series: Iterator[tuple[pd.Series, pd.Series]], model_file: str, dropout: float, seed: int,
                     batch: int) -> Iterator[tuple[list[str | None], list[np.ndarray | None]]]:
    """Texts with their ids, ``batch`` at a time, so that no task holds the ids of many texts."""
    known = vocabulary(model_file)
    for all_texts, documents in series:
        for at in range(0, len(all_texts), batch):
            texts = all_texts.iloc[at:at + batch].tolist()
            yield texts, encode(texts, known, dropout, seed, documents.iloc[at:at + batch].tolist())


def decode(ids: np.ndarray, known: PieceVocabulary) -> str:
    """The text of piece ids, without the space that encoding puts before it."""
    return b"".join(map(known.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def decoded(piece_ids: Column, model_file: str) -> Column:
    """The text of piece ids; null for null."""

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        known = vocabulary(model_file)
        return rows.map(lambda ids: decode(ids, known), na_action="ignore")

    return text(piece_ids)


def round_trip(text: Column, model_file: str, dropout: float = 0.1, seed: int = 0, batch: int = 1000,
               document: Column | None = None) -> Column:
    """Struct ``(piece_ids, lossless)``: :func:`encoded`, and whether it decodes
    to the text again, checked where the ids are made; null texts are lossless."""

    @F.pandas_udf("piece_ids array<int>, lossless boolean")
    def both(series: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = vocabulary(model_file)
        for texts, ids in _encoded_batches(series, model_file, dropout, seed, batch):
            same = [found is None or decode(found, known) == t for t, found in zip(texts, ids)]
            yield pd.DataFrame({"piece_ids": pd.Series(ids, dtype=object), "lossless": same})

    return both(text, _name(document))
