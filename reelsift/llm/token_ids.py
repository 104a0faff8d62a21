"""Token ids of whole texts, written as compressed blocks in the order of the document ids.

A table of token ids is a Parquet folder with a row for each block: the documents in it, how many
ids each has, and the ids as one range-coded, checksummed payload. Blocks decode on their own, so
readers split the work as they like; shards follow the order of the documents.
"""

from __future__ import annotations

import string
import sys
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelsift.llm.range_coder import decode_block, encode_block
from reelsift.session import prepare

BLOCK_IDS = 1 << 20
SIGNS = string.punctuation
_WORKER: dict[int, "WordIds"] = {}


def blank_separated(text: str) -> list[str]:
    """Parts of a text that the tokenizer treats alone; lower-cased where that can't matter.

    The tokenizer drops white space and lower-cases, so parts between ASCII blanks are independent.
    Its own lower-casing is left to it for texts beyond Latin-1, where letters can combine, and for
    texts that may hold the name of a special token.
    """
    if "<|" not in text:
        try:
            text.encode("latin-1")
            text = text.lower()
        except UnicodeEncodeError:
            pass
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


class WordIds(dict):
    """Token ids by word, as little-endian 32-bit bytes.

    Holds the words of the last one or two times ``limit`` different ones, so that frequent words
    stay and memory is bounded.
    """

    def __init__(self, tokenizer: str, limit: int):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer), limit
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.before: dict[str, bytes] = {}
        self.bare = BareWords(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        found = self.before.get(word)
        if found is None:
            head = word.rstrip(SIGNS)
            if head != word and self.bare.takes(head):  # signs after letters are a part of their own
                found = self[head] + self[word[len(head):]]
            elif self.bare.takes(word):
                found = self.bare.encode(word)
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                found = np.array(ids, "<u4").tobytes()
        if len(self) >= self.limit:
            self.before = dict(self)
            self.clear()
            self[""] = b""
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, blank_separated(text))) if text else b""


class BareWords:
    """Straight way to the tokenizer's merges for lower-case words of Latin-1 letters.

    Normalising and splitting leave such a word as it is, if it holds for a first few of them.
    """

    def __init__(self, tokenizer):
        self.merges = tokenizer.model
        visible = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
        hidden = [b for b in range(256) if b not in visible]  # byte-level models write these anew
        self.letters = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        probes = ["the", "thattion", "\u00e9l\u00e8ve", "stra\u00dfe", "a\u00f1o\u00e0", "zqxjkv"]
        self.usable = all(self.encode(w) == np.array(
            tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in probes)

    def takes(self, word: str) -> bool:
        return self.usable and word.isalpha() and word.islower() and (
            word.isascii() or max(word) <= "\xff")

    def encode(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        ids = array("I", [t.id for t in self.merges.tokenize(word)])
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()


def _block_writer(shared, key: int, end_id: int, vocabulary: int, cache_words: int,
                  id_type: pa.DataType) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _WORKER:
            _WORKER.clear()
            _WORKER[key] = WordIds(shared.value, cache_words)
        words = _WORKER[key]
        end = np.array([end_id], "<u4").tobytes()
        names, parts, held, first = [], [], 0, 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pa.RecordBatch.from_pydict({
                "first": pa.array([first], pa.int64()), "ids": pa.array([len(ids)], pa.int64()),
                "documents": pa.array([names], pa.list_(id_type)),
                "lengths": pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64())),
                "payload": pa.array([encode_block(ids, vocabulary)], pa.binary())})

        for batch in batches:
            for name, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                names.append(name)
                parts.append(words.encode(text) + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    names, parts, first, held = [], [], first + held, 0
        if parts:
            yield block()
    return write


def encode_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text", cache_words: int = 600_000) -> DataFrame:
    """Encode every whole text, append ``end_id`` to it and pack the ids in order of ``id_col``.

    Returns the rows of a table of token ids, to be written as Parquet: ``shard, first`` (ids before
    the block in its shard), ``ids`` (in the block), ``documents, lengths, payload``. Ids are those of
    the tokenizers library without added special tokens, padding or truncation. Null and empty texts
    have the end id only. Null ids come first; rows with equal ids follow each other in any order. A
    block holds whole documents: one very long text can make a larger block.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    vocabulary = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
    shared = spark.sparkContext.broadcast(definition)
    rows = docs.select(id_col, text_col)
    id_type = rows.schema[id_col].dataType.simpleString()
    writer = _block_writer(shared, hash((tokenizer_path, id(shared))), end_id,
                           max(vocabulary, end_id + 1), cache_words,
                           to_arrow_type(rows.schema[id_col].dataType))
    return (rows.repartitionByRange(id_col).sortWithinPartitions(id_col)
            .mapInArrow(writer, f"first long, ids long, documents array<{id_type}>, "
                                "lengths array<long>, payload binary")
            .withColumn("shard", F.spark_partition_id()))


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            lengths = row.column("lengths").flatten().to_numpy()
            ids = decode_block(row.column("payload")[0].as_buffer()).tobytes()
            ends = np.cumsum(lengths)
            cuts = pa.array(np.concatenate([[0], ends * 4]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [row.column("documents").flatten(),
                 pa.array(row.column("start")[0].as_py() + ends - lengths), pa.array(lengths),
                 pa.Array.from_buffers(pa.binary(), len(lengths),
                                       [None, cuts.buffers()[1], pa.py_buffer(ids)])],
                names=["document", "start", "n_tokens", "ids"])


def read_token_ids(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of a table of token ids: ``id_col, start long, n_tokens long, ids binary``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit
    integers. A damaged block fails the read.
    """
    prepare(spark)
    blocks = spark.read.parquet(path)
    sizes = sorted(blocks.groupBy("shard").agg(F.sum("ids")).collect())  # one row for each shard
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    shards = spark.createDataFrame([(s, b) for (s, _), b in zip(sizes, before, strict=False)],
                                   "shard int, before long")
    id_type = blocks.schema["documents"].dataType.elementType.simpleString()
    return (blocks.join(F.broadcast(shards), "shard")
            .select((F.col("before") + F.col("first")).alias("start"), "documents", "lengths",
                    "payload")
            .mapInArrow(_read_blocks, f"document {id_type}, start long, n_tokens long, ids binary")
            .withColumnRenamed("document", id_col))
