"""SentencePiece encoding with merge-dropout, and its exact inverse.

Byte-pair merges are taken from an agenda, best score first and then leftmost.
Each candidate may be skipped by a hash of a key, which names the document and
the word's place in it: every occurrence is cut anew.  A document gets another
valid segmentation under another seed, and always the same one under the same
seed, on any machine and after any retry.  Characters outside the vocabulary
become their UTF-8 bytes, so decoding returns the very text.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from httplog.llm.words import mix, runs, slices

# No piece has a space after another character or holds a line break, so merges never leave such a unit.
UNIT = re.compile(r" *[^ \n]+| +|\n")
SPACE = "▁"
# Longer units go through a heap, one merge at a time.
SHORT = 64
# Bytes of text, or pieces, that a task works on at once.
SLICE = 1 << 20
_NEVER = np.iinfo(np.int32).max
_PLACES = mix(np.arange(1, 4, dtype=np.uint64))


class Codec:
    """Vocabulary of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = len(model)
        names = [model.id_to_piece(i) for i in range(self.size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(self.size)]
        self.byte = {int(n[3:5], 16): i for i, n in enumerate(names) if model.is_byte(i)}
        known = {n: i for i, n in enumerate(names) if not special[i]}
        # Symbols past the vocabulary stand for single characters without a piece.
        self.symbol = np.arange(0x110000, dtype=np.int32) + self.size
        for name, i in known.items():
            if len(name) == 1:
                self.symbol[ord(name)] = i
        self.symbol[ord(" ")], self.symbol[ord(SPACE)] = known[SPACE], ord(SPACE) + self.size
        _, rank = np.unique([-model.get_score(i) for i in range(self.size)], return_inverse=True)
        merges = {}
        single = lambda s: known.get(s, int(self.symbol[ord(s)]) if len(s) == 1 else None)
        for name, i in known.items():
            for cut in range(1, len(name)):
                left, right = single(name[:cut]), single(name[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = i
        self._place(merges, rank)
        self.text = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else b"" if special[i] else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]

    def _slot(self, pair: np.ndarray, table: int) -> np.ndarray:
        return (pair.astype(np.uint64) * self.factors[table] >> np.uint64(44)).astype(np.int64) + (table << 20)

    def _place(self, merges: dict[int, int], rank: np.ndarray) -> None:
        """Merges by a hash of their pair, for lookup without a search: each has
        its slot in the first table, or in the second where another pair took it.
        Factors are drawn until all have one."""
        all_pairs, results = np.array(list(merges), np.int64), np.array(list(merges.values()), np.int32)
        rng, left = np.random.default_rng(0), True
        while left:
            self.factors = rng.integers(0, 1 << 63, 2, np.uint64) * np.uint64(2) + np.uint64(1)
            self.pairs, self.merged, self.rank = np.full(2 << 20, -1, np.int64), np.zeros(2 << 20, np.int32), np.full(2 << 20, _NEVER, np.int32)
            found, result = all_pairs, results
            for table in (0, 1):
                at = self._slot(found, table)
                self.pairs[at], self.merged[at], self.rank[at] = found, result, rank[result]
                rest = self.pairs[at] != found
                found, result = found[rest], result[rest]
            left = len(found) > 0

    def candidates(self, left: np.ndarray, right: np.ndarray, key: np.ndarray, places: tuple[np.ndarray, ...], dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging neighbours; those that the key skips, or that form no piece, never merge."""
        pair = left.astype(np.int64) << 32 | right
        at = self._slot(pair, 0)
        other = np.flatnonzero(self.pairs[at] != pair)
        at[other] = self._slot(pair[other], 1)
        rank = np.where(self.pairs[at] == pair, self.rank[at], _NEVER)
        if dropout:
            for factor, place in zip(_PLACES, places, strict=True):
                key = key + factor * place.astype(np.uint64)
            rank[mix(key) < np.uint64(min(dropout, 1.0) * (2**64 - 2**11))] = _NEVER
        return rank, self.merged[at]

    def merge_long(self, symbols: np.ndarray, key: np.uint64, dropout: float) -> np.ndarray:
        """Segmentation of one unit by a heap of candidates."""
        n = len(symbols)
        own, after, before, end = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = []

        def add(lefts: list[int]) -> None:
            lefts = [i for i in lefts if i >= 0 and after[i] < n]
            if lefts:
                at = [after[i] for i in lefts]
                spans = (np.array(lefts), np.array(at), np.array([end[j] for j in at]))
                ranks, results = self.candidates(np.array([own[i] for i in lefts]), np.array([own[j] for j in at]), np.full(len(at), key), spans, dropout)
                for rank, i, last, result in zip(ranks.tolist(), lefts, spans[2].tolist(), results.tolist(), strict=True):
                    if rank != _NEVER:
                        heapq.heappush(agenda, (rank, i, last, end[i], result))

        add(list(range(n)))
        while agenda:
            _, i, last, middle, result = heapq.heappop(agenda)
            if own[i] < 0 or end[i] != middle or middle >= n or own[middle] < 0 or end[middle] != last:
                continue
            own[i], own[middle], end[i], after[i] = result, -1, last, after[middle]
            if after[i] < n:
                before[after[i]] = i
            add([before[i], i])
        return np.array([s for s in own if s >= 0], np.int32)

    def merge_short(self, symbols: np.ndarray, unit: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Segmentations of many units at once: each round takes the next merge
        from the agenda of every unit.  ``unit`` numbers the unit of each symbol."""
        done_symbols, done_units, unit = [], [], unit.astype(np.int32)
        first = np.concatenate([[True], unit[1:] != unit[:-1]]) if len(unit) else np.zeros(0, bool)
        place = np.arange(len(unit), dtype=np.int32)
        start = place - np.maximum.accumulate(np.where(first, place, 0)) if len(unit) else unit
        end = start + 1
        rank, result = np.full(len(unit), _NEVER, np.int32), np.zeros(len(unit), np.int32)
        look = np.arange(len(unit))
        while len(unit):
            look = look[(look >= 0) & (look + 1 < len(unit))]
            rank[look] = _NEVER
            look = look[unit[look] == unit[look + 1]]
            rank[look], result[look] = self.candidates(symbols[look], symbols[look + 1], keys[unit[look]], (start[look], start[look + 1], end[look + 1]), dropout)
            begins = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
            sizes = np.diff(np.append(begins, len(unit)))
            best = np.minimum.reduceat(rank, begins)
            live = np.repeat(best != _NEVER, sizes)
            done_symbols.append(symbols[~live])
            done_units.append(unit[~live])
            hit = np.flatnonzero(live & (rank == np.repeat(best, sizes)))
            hit = hit[np.concatenate([[True], unit[hit][1:] != unit[hit][:-1]])] if len(hit) else hit
            symbols[hit], end[hit] = result[hit], end[hit + 1] if len(hit) else end[hit]
            rank[hit + 1] = _NEVER
            live[hit + 1] = False
            # Only pairs on either side of a merge have changed.
            look = (np.cumsum(live) - 1)[hit]
            look = np.concatenate([look - 1, look])
            rank[hit] = _NEVER
            symbols, unit, start, end, rank, result = (x[live] for x in (symbols, unit, start, end, rank, result))
        units = np.concatenate(done_units) if done_units else unit
        order = np.argsort(units, kind="stable")
        return (np.concatenate(done_symbols) if done_symbols else symbols)[order], units[order]

    def encode(self, texts: list[str | None], documents: np.ndarray, dropout: float, seed: int) -> list[np.ndarray]:
        """Piece ids of each text.  Under dropout every occurrence of a word has a
        key of its own, from its document's number and its place there; without,
        each distinct word is segmented once."""
        cut = [UNIT.findall(" " + text) if text else [] for text in texts]
        if dropout:
            units, counts = list(chain.from_iterable(cut)), np.array([len(x) for x in cut], np.int64)
            ends = np.cumsum(counts)
            places = np.split(np.arange(len(units)), ends[:-1])
            own = mix(documents.astype(np.uint64) + np.uint64(seed * int(_PLACES[1]) % 2**64))
            keys = mix(np.repeat(own, counts) + (np.arange(len(units)) - np.repeat(ends - counts, counts)).astype(np.uint64) * _PLACES[0])
        else:
            known = defaultdict(count().__next__)
            places = [np.fromiter(map(known.__getitem__, x), np.int64, len(x)) for x in cut]
            units, keys = list(known), np.zeros(len(known), np.uint64)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        symbols = self.symbol[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        begins = np.cumsum(sizes) - sizes
        number = np.repeat(np.arange(len(units)), sizes)
        long = np.flatnonzero(sizes > SHORT)
        short = sizes[number] <= SHORT
        found, owner = self.merge_short(symbols[short], number[short], keys, dropout)
        for i in long:
            part = self.merge_long(symbols[begins[i] : begins[i] + sizes[i]], keys[i], dropout)
            found, owner = np.append(found, part), np.append(owner, np.full(len(part), i))
        found, owner = self._as_bytes(found, owner)
        order = np.argsort(owner, kind="stable")
        found, bounds = found[order], np.searchsorted(owner[order], np.arange(len(units) + 1))
        out = []
        for at in places:
            counts = bounds[at + 1] - bounds[at]
            ends = np.cumsum(counts)
            out.append(found[np.repeat(bounds[at] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)])
        return out

    def _as_bytes(self, found: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace symbols outside the vocabulary by the pieces of their UTF-8 bytes."""
        outside = found >= self.size
        if not outside.any():
            return found, owner
        spelled = {int(s): [self.byte[b] for b in chr(s - self.size).encode()] for s in np.unique(found[outside])}
        counts = np.ones(len(found), np.int64)
        counts[outside] = [len(spelled[s]) for s in found[outside].tolist()]
        out = np.repeat(found, counts)
        out[np.repeat(outside, counts)] = [b for s in found[outside].tolist() for b in spelled[s]]
        return out, np.repeat(owner, counts)

    def decode(self, ids: list[int]) -> str:
        """The text whose encoding is ``ids``, whatever merges were skipped."""
        return b"".join(map(self.text.__getitem__, ids))[1:].decode()


_CODECS: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """A worker reads a model once."""
    if path not in _CODECS:
        _CODECS[path] = Codec(path)
    return _CODECS[path]


def encode(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text) with ``piece_ids``.

    ``model`` is the path of a SentencePiece BPE model on every machine.  Each
    merge is skipped with probability ``dropout``; 0 gives the model's own
    encoding, 1 single characters.  A null or empty text has no pieces, and
    repeated rows are encoded alike.  An existing ``piece_ids`` is replaced.
    """
    kept = docs.drop("piece_ids").withColumn("_document", F.xxhash64("doc_id"))
    schema = T.StructType([*kept.schema, T.StructField("piece_ids", T.ArrayType(T.IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for b in slices(batches, "text", SLICE):
            ids = own.encode(b.column("text").to_pylist(), b.column("_document").to_numpy(), dropout, seed)
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            held = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*b.columns, held], [*b.schema.names, "piece_ids"])

    return kept.mapInArrow(encoded, schema).drop("_document")


def decode(rows: DataFrame, model: str, name: str = "decoded") -> DataFrame:
    """``rows`` with the text of their ``piece_ids`` in a new column; no pieces give an empty text, null stays null."""
    kept = rows.drop(name)
    schema = T.StructType([*kept.schema, T.StructField(name, T.StringType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for b in batches:
            for part in runs(b.column("piece_ids").offsets.to_numpy(), SLICE):
                rows = b.slice(part.start, part.stop - part.start)
                ids = rows.column("piece_ids")
                flat, bounds = ids.values.to_numpy(), ids.offsets.to_numpy()
                texts = [own.decode(flat[i:j].tolist()) if full else None for i, j, full in zip(bounds[:-1], bounds[1:], ids.is_valid().to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*b.schema.names, name])

    return kept.mapInArrow(decoded, schema)
