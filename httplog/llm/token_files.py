"""Token files: tokenized documents, compressed one by one.

A file is a Parquet dataset of blocks in document order.  A block holds about
a megabyte of compressed documents end to end (``payload``), and the arrays that
say where each lies (``doc_ids``, ``ends``, ``n_tokens``).  The dictionary, trained on
serialized id arrays and shared by all documents, lets even short ones compress
well, and any one document can be read without its neighbours.  It is kept in
the dataset's folder, with its hash and the width of the ids, so the folder is
all that a reader needs.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from httplog.llm import tables, words

# Training reads about this many documents, chosen by hash of their ids, and of each this many ids, from anywhere in it.
SAMPLE_DOCS, SAMPLE_IDS = 2000, 2000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
# Distinct words whose ids a worker remembers.
REMEMBERED_WORDS = 1 << 19
WORDS_AT_ONCE = 1000

BLOCKS = "shard int, block int, first_token long, dictionary string, doc_ids array<long>, n_tokens array<long>, ends array<long>, payload binary"
# Where a dataset keeps its dictionary; Spark's readers skip names with an underscore.
OPENER = "_dictionary"
OPENS = "hash string, width int, bytes binary"
_CLOSING = ",.;:!?%$&#*)\""
# Composed letters, whose small forms are such letters too: no normal form changes a word of these.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


class Encoder:
    """Ids of whole texts as little-endian integers of ``width`` bytes.

    The tokenizer must treat white space as a mere gap between words, Latin
    capitals as small letters, and punctuation after such a letter or a digit as a
    piece of its own (checked by the tests for the one in use).  So texts are cut at
    spaces and line breaks, and each distinct word is tokenized once, without its
    closing punctuation.
    """

    def __init__(self, path: str, width: int, end_id: int):
        from tokenizers import Tokenizer

        # Spark has a task for every core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.type, self.known = Tokenizer.from_file(path), f"<u{width}", {"": b""}
        self.tokenizer.encode_special_tokens = False
        self.end = np.array([end_id], self.type).tobytes()
        model, vocabulary = json.loads(self.tokenizer.to_str())["model"], self.tokenizer.get_vocab()
        mark = model.get("end_of_word_suffix")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if mark and t.endswith(mark)]] = True

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; new words of all texts are tokenized together."""
        cut = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set().union(*cut) - self.known.keys()
        if new:
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known = {"": b""}
                new = set().union(*cut) - self.known.keys()
            self._learn(new)
        get, end = self.known.__getitem__, self.end
        for held in cut:
            yield b"".join(map(get, held)) + end

    def _learn(self, new: set[str]) -> None:
        known, closed, pieces = self.known, [], set()
        for word in new:
            core = word.rstrip(_CLOSING)
            if core[-1:].isalnum() and core.isascii() or _LETTERS(core):
                closed.append((word, core.lower(), word[len(core) :]))
                pieces.add(closed[-1][1])
            else:
                pieces.add(word)
        pieces.update(tail for _, _, tail in closed)
        pieces -= known.keys()
        # Plain words give one run of tokens each, of which the last one ends a word: they need no look-up of their own.
        plain = [w for w in pieces if _LETTERS(w)] if self.ends.any() else []
        for i in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[i : i + WORDS_AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids)
            data, width = ids.astype(self.type).tobytes(), int(self.type[2:])
            stops = ((np.flatnonzero(self.ends[ids]) + 1) * width).tolist()
            known.update(zip(part, (data[i:j] for i, j in zip([0, *stops[:-1]], stops, strict=True)), strict=True))
        others = list(pieces.difference(plain))
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        known.update((w, np.array(x.ids, self.type).tobytes()) for w, x in zip(others, found, strict=True))
        for word, core, tail in closed:
            known[word] = known[core] + known[tail]


_ENCODERS: dict[tuple, Encoder] = {}


def _encoder(*how) -> Encoder:
    """A worker keeps its encoder, and the words it knows, from task to task."""
    if how not in _ENCODERS:
        _ENCODERS[how] = Encoder(*how)
    return _ENCODERS[how]


def train_dictionary(docs: DataFrame, how: tuple[str, int, int]) -> bytes:
    """A dictionary from a bounded sample of ``docs``; empty if they are too few or too short to train one."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = [x[: SAMPLE_IDS * how[1]] for x in _encoder(*how)(b.column("text").to_pylist())]
            yield pa.RecordBatch.from_pydict({"ids": pa.array(ids, pa.binary())})

    share = min(1.0, SAMPLE_DOCS / max(docs.count(), 1))
    place, length = F.xxhash64("doc_id"), 8 * SAMPLE_IDS
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - length, F.lit(0)) + 1) + 1
    chosen = docs.where(F.pmod(place, F.lit(1 << 30)) < int(share * (1 << 30))).select(F.substring("text", start, F.lit(length)).alias("text"))
    # At most a few megabytes, whatever the number of documents.
    samples = [bytes(r["ids"]) for r in chosen.mapInArrow(encoded, "ids binary").limit(2 * SAMPLE_DOCS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) > 50 else b""
    except zstandard.ZstdError:
        return b""


def write(docs: DataFrame, tokenizer: str, end_id: int, vocabulary: int = 1 << 16, job: str = "token_files") -> str:
    """Tokenize ``docs`` (doc_id, text) into a new folder, in ascending order
    of doc_id, and return it.

    ``tokenizer`` is the path of a ``tokenizers`` file on every machine, and
    ``end_id`` closes each document.  A null text is empty: its document holds
    the closing id alone.  Rows with a null doc_id are left out, repeated ones
    are written each.  A very long text is one document like any other.
    """
    how = (tokenizer, 2 if max(vocabulary - 1, end_id) < 1 << 16 else 4, end_id)
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    dictionary = train_dictionary(rows, how)
    name = dictionary_hash(dictionary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, press = _encoder(*how), zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        ids, sizes, ends, payload = [], [], [], bytearray()

        def closed() -> pa.RecordBatch:
            row = [shard, block, first, name, ids, sizes, ends, bytes(payload)]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _ARROW.types, strict=True)], schema=_ARROW)

        for batch in words.slices(batches, "text"):
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text").to_pylist()), strict=True):
                payload += press.compress(data)
                ids.append(doc_id), sizes.append(len(data) // how[1]), ends.append(len(payload))
                if len(payload) >= BLOCK_BYTES:
                    yield closed()
                    first += sum(sizes)
                    block, ids, sizes, ends, payload = block + 1, [], [], [], bytearray()
        if ids:
            yield closed()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    folder = tables.written(ordered.mapInArrow(pack, BLOCKS), job)
    opener = docs.sparkSession.createDataFrame([(name, how[1], dictionary)], OPENS)
    opener.coalesce(1).write.parquet(f"{folder}/{OPENER}")
    return folder


_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("dictionary", pa.string()),
                    ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("payload", pa.binary())])


def dictionary_hash(dictionary: bytes) -> str:
    return f"{zlib.crc32(dictionary):08x}-{len(dictionary)}"


def opener(spark: SparkSession, folder: str) -> tuple[bytes, int]:
    """The dictionary of a folder and the width of its ids."""
    row = spark.read.schema(OPENS).parquet(f"{folder}/{OPENER}").first()
    return bytes(row["bytes"]), row["width"]


def documents_in(block: dict, dictionary: bytes, width: int) -> Iterator[np.ndarray]:
    """Ids of each document of a block, in order."""
    if block["dictionary"] != dictionary_hash(dictionary):
        raise ValueError("this block was written with another dictionary")
    open_ = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    begin = 0
    for end in block["ends"]:
        yield np.frombuffer(open_.decompress(block["payload"][begin:end]), f"<u{width}").astype("<u4")
        begin = end


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[int] | None:
    """The ids of one document; None if the folder has none of that id."""
    held = spark.read.schema(BLOCKS).parquet(folder).where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
    at = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    begin = F.coalesce(F.get("ends", at - 2), F.lit(0))
    # Only the document's own bytes leave the block.
    part = F.substring("payload", (begin + 1).cast("int"), (F.get("ends", at - 1) - begin).cast("int"))
    row = held.select("dictionary", F.array(F.get("ends", at - 1) - begin).alias("ends"), part.alias("payload")).first()
    return None if row is None else next(documents_in(row.asDict(), *opener(spark, folder))).tolist()


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files with its place in the whole stream of ids
    (``start``), its length, and the checksum of its ids as 32-bit integers."""
    blocks, how = spark.read.schema(BLOCKS).parquet(folder), opener(spark, folder)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = list(documents_in(block, *how))
                sizes = np.array([len(x) for x in ids], "int64")
                starts = block["first_token"] + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([block["shard"]] * len(ids), pa.int32()), "doc_id": pa.array(block["doc_ids"], pa.int64()), "start": pa.array(starts),
                    "n_tokens": pa.array(sizes), "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                })

    # One row for each shard, of which there are as many as the write had tasks.
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("_sum"))
    before = F.sum("_sum").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("shard", F.coalesce(before, F.lit(0)).alias("_before"))
    found = blocks.mapInArrow(check, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")
