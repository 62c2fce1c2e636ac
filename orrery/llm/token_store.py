"""Token ids of documents in compressed binary blocks.

A store is a folder with two Parquet tables. ``dictionary`` holds one row: the
tokenizer's digest, the width of an id in bytes and a zstandard dictionary
trained on serialized id arrays. ``blocks`` holds rows of up to a megabyte of
payload: the documents' ids, each compressed on its own with that dictionary,
one after the other, beside an index of their ids, token counts and end
offsets and the dictionary's hash. Blocks follow the order of doc_id, so a
training reader streams them, and a single short document costs one block read
and the decompression of its own few bytes.
"""

from __future__ import annotations

import array
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
BLOCK_DOCUMENTS = 4096
#: The compression dictionary is trained on about this many documents, and on this much of each.
SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 4096
DICTIONARY_BYTES = 1 << 16
#: A worker forgets what it remembers of texts beyond this many bytes, and remembers no piece longer than a natural word.
REMEMBERED_BYTES = 250_000_000
LONGEST_REMEMBERED = 40
#: What an entry takes beside its characters and ids.
_ENTRY_BYTES = 180

_BLOCKS = (
    "shard int, block int, dictionary_hash string, start long, n_tokens long, first_id long, last_id long, "
    "doc_ids array<long>, counts array<long>, ends array<long>, payload binary"
)
#: Where byte-level tokenizers always cut: before a word's single leading space and around other white space.
_CHUNKS = re.compile(r" ?\S+|\s+(?!\S)|\s")
#: Characters that Python and the tokenizer do not agree to call white space.
_UNSURE = re.compile("[\x1c-\x1f\x85]")
#: A word or number and the ASCII punctuation behind it; apostrophes stay with their word.
_TAIL = re.compile(r"( ?\S*?)([!-&(-/:-@\[-`{-~]+)")
#: Byte-level vocabularies write printable bytes as themselves and the others, in order, as characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_BYTE_NAMES[ord(" ")])
#: Letters before this character have been letters in every Unicode version.
_LATER_LETTERS = "\u0250"


class _Remembered(dict):
    """Serialized ids by chunk of text, made on first sight."""

    def __init__(self, make):
        self.make = make
        self.bytes = 0

    def __missing__(self, key: str) -> bytes:
        ids = self.make(key)
        if len(key) <= LONGEST_REMEMBERED:
            if self.bytes > REMEMBERED_BYTES:
                self.clear()
                self.bytes = 0
            self[key] = ids
            self.bytes += _ENTRY_BYTES + 2 * len(key) + len(ids)
        return ids


class Encoder:
    """Texts to serialized little-endian ids, equal to encoding each whole text with the tokenizer.

    A byte-level tokenizer never merges across the pieces its split pattern
    cuts, so each distinct piece is encoded once per worker and remembered.
    Texts that hold one of the tokenizer's added tokens, and tokenizers of
    other kinds, take the plain way.
    """

    _made: dict[str, Encoder] = {}

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        settings = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.width = id_width(tokenizer_json)
        before = settings.get("pre_tokenizer") or {}
        by_piece = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        self.by_piece = by_piece and not settings.get("normalizer")
        self.added = [t["content"] for t in settings.get("added_tokens", [])]
        pieces = _Remembered(self._encode)
        words = _Remembered(self._encode_word)

        def by_words(chunk: str) -> bytes:
            if chunk.removeprefix(" ").isalpha():
                return words[chunk]
            found = _TAIL.fullmatch(chunk)
            if found and found[1].removeprefix(" ").isalpha():
                return words[found[1]] + pieces[found[2]]
            return self._encode(chunk)

        self.chunks = _Remembered(by_words)

    @classmethod
    def of(cls, tokenizer_json: str) -> Encoder:
        """One encoder for a worker process, kept from task to task."""
        key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
        if key not in cls._made:
            cls._made.clear()
            cls._made[key] = cls(tokenizer_json)
        return cls._made[key]

    def _encode(self, text: str) -> bytes:
        return self.serialize(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: str) -> bytes:
        """Ids of letters behind at most one space, which are one piece and can go straight to the model."""
        if word.isascii():
            named = word.replace(" ", _SPACE)
        elif max(word) < _LATER_LETTERS:
            named = word.encode().decode("latin-1").translate(_BYTE_NAMES)
        else:
            return self._encode(word)
        return self.serialize([token.id for token in self.model.tokenize(named)])

    def serialize(self, ids: list[int]) -> bytes:
        return array.array("H" if self.width == 2 else "I", ids).tobytes()

    def __call__(self, text: str) -> bytes:
        if not self.by_piece or _UNSURE.search(text) or any(t in text for t in self.added):
            return self._encode(text)
        return b"".join(map(self.chunks.__getitem__, _CHUNKS.findall(text)))


def id_width(tokenizer_json: str) -> int:
    """Bytes that hold any id of the tokenizer: 2 or 4."""
    settings = json.loads(tokenizer_json)
    ids = [t["id"] for t in settings.get("added_tokens", [])]
    vocabulary = settings["model"]["vocab"]
    ids += vocabulary.values() if isinstance(vocabulary, dict) else [len(vocabulary)]
    return 2 if max(ids, default=0) < 1 << 16 else 4


def count_tokens(texts: Column, tokenizer_json: str) -> Column:
    """How many ids each whole text has, without an end id; 0 for null."""
    shared = SparkSession.active().sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("long")
    def count(texts):
        encode = Encoder.of(shared.value)
        return texts.map(lambda t: len(encode(t or "")) // encode.width).astype("int64")

    return count(texts.cast("string"))


def _dictionary(docs: DataFrame, encoded) -> bytes:
    """A dictionary trained on a bounded sample; empty when there is too little to learn from."""
    total = docs.count()
    part = min(1.0, SAMPLE_DOCUMENTS / max(total, 1))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(part * (1 << 30)))

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoded()
        for batch in batches:
            yield pa.record_batch({"ids": pa.array([encode(t or "")[:SAMPLE_BYTES] for t in batch["text"].to_pylist()], pa.binary())})

    samples = [bytes(r.ids) for r in sample.select("text").mapInArrow(starts, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Write the ids of every document's whole text, each closed by ``end_id``, as a new store at ``path``.

    ``docs`` needs doc_id and text; further columns are ignored. A null text
    counts as empty and gives the end id alone. Rows are kept one for one:
    repeated ids stay apart, ordered by a hash of their text, and null ids come
    first. ``path`` must not exist yet. No document is cut; one that is longer
    than a block gets a block of its own.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def encoded():
        return Encoder.of(shared.value)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dictionary = _dictionary(rows, encoded)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame(
        [(digest, id_width(tokenizer_json), bytearray(dictionary))], "hash string, id_width int, content binary"
    ).coalesce(1).write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, compress = encoded(), _compressor(dictionary)
        end = encode.serialize([end_id])
        shard, block, start, size = TaskContext.get().partitionId(), 0, 0, 0
        ids, counts, ends, frames = [], [], [], []

        def close() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            row = (shard, block, digest, start, sum(counts), min(known, default=None), max(known, default=None), ids, counts, ends, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _BLOCK_TYPES)], _BLOCK_NAMES)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                data = encode(text or "") + end
                frame = compress(data)
                if ids and (size + len(frame) > BLOCK_BYTES or len(ids) >= BLOCK_DOCUMENTS):
                    yield close()
                    block, start, size = block + 1, start + sum(counts), 0
                    ids, counts, ends, frames = [], [], [], []
                size += len(frame)
                ids.append(doc_id)
                counts.append(len(data) // encode.width)
                ends.append(size)
                frames.append(frame)
        if ids:
            yield close()

    ordered = (
        rows.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(pack, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


_BLOCK_NAMES = [c.split()[0] for c in _BLOCKS.split(", ")]
_BLOCK_TYPES = [
    pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(),
    pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(),
]


def _compressor(dictionary: bytes):
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=True).compress


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the store, or of the few in ``doc_ids``.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the ids
    of all documents before this one. Asking for single documents reads only
    the blocks whose id range can hold them and decompresses nothing else.
    """
    about = spark.read.parquet(f"{path}/dictionary").first()
    digest, width, dictionary = about["hash"], about["id_width"], bytes(about["content"])
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"the dictionary under {path} does not match its hash")
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each writing task, so the running total stays small whatever the corpus holds.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = shards.select(
        "shard", (F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before")
    )
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        found = F.lit(False)
        for i in sorted(wanted):
            found = found | ((F.col("first_id") <= i) & (F.col("last_id") >= i))
        blocks = blocks.where(found)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        expand = zstandard.ZstdDecompressor(dict_data=known).decompress
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name][k].as_py() for name in ("dictionary_hash", "before", "start", "doc_ids", "counts", "ends")}
                if row["dictionary_hash"] != digest:
                    raise ValueError("a block was written with another dictionary")
                payload = batch["payload"][k].as_buffer()
                at, begin, out = row["before"] + row["start"], 0, []
                for doc_id, count, end in zip(row["doc_ids"], row["counts"], row["ends"]):
                    if wanted is None or doc_id in wanted:
                        ids = expand(payload[begin:end])
                        out.append((doc_id, at, count, ids if width == 4 else widen(ids)))
                    at, begin = at + count, end
                columns = list(zip(*out)) or [()] * 4
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    columns = ["dictionary_hash", "before", "start", "doc_ids", "counts", "ends", "payload"]
    return blocks.join(F.broadcast(before), "shard").select(*columns).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def widen(ids: bytes) -> bytes:
    """16-bit ids as 32-bit ones."""
    import numpy as np

    return np.frombuffer(ids, "<u2").astype("<u4").tobytes()
