"""Token counts of whole texts for a SentencePiece BPE model, without shuffling any words.

No piece of such a model holds a word boundary after its first characters, so merges never cross
from one word into the next and the count of a text is the sum over its words. Words are looked up
in two tiers: a compact table of the corpus's frequent words, broadcast to all executors, and a
cache in each Python worker, which encodes the words it misses. Both only save time; every count
is the library's own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.session import prepare

BOUNDARY = "▁"  # how SentencePiece writes a space
_RUN = re.compile(r" +[^ ]*")
_WORKER: dict[int, "WordLengths"] = {}


def split_words(text: str) -> list[str]:
    """Words of a text, each without the one space before it.

    The library puts a space before every text; a run of several spaces belongs to the word that
    follows it.
    """
    if BOUNDARY in text:
        text = text.replace(BOUNDARY, " ")
    if "  " not in text and text[:1] != " ":
        return text.split(" ") if text else []
    return [run[1:] for run in _RUN.findall(" " + text)]


class WordLengths(dict):
    """Number of tokens by word: starts as the frequent words and learns the rest as they come.

    Once it holds ``limit`` learnt words it forgets them and starts over, so that memory stays
    bounded however many different words a corpus has.
    """

    def __init__(self, model: bytes, frequent: dict[str, int], limit: int):
        from sentencepiece import SentencePieceProcessor

        super().__init__(frequent)
        self.frequent, self.limit = frequent, limit
        self.model = SentencePieceProcessor(model_proto=model)
        self[""] = 1  # a space with no word after it

    def __missing__(self, word: str) -> int:
        if len(self) >= len(self.frequent) + self.limit:
            self.clear()
            self.update(self.frequent)
            self[""] = 1
        n = len(self.model.encode(word))
        if len(word) <= 64:
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, split_words(text))) if text else 0


def frequent_words(docs: DataFrame, text_col: str = "text", per_task: int = 8192,
                   size: int = 65536) -> list[str]:
    """About the ``size`` most frequent words over all texts.

    Each task counts its own texts and passes on its ``per_task`` most frequent words only; rarer
    words of a task are dropped along the way. That is safe because the list decides only which
    words need no encoding.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update(split_words(text or ""))
                if len(words) > 60 * per_task:
                    words = Counter(dict(words.most_common(20 * per_task)))
        top = [(w, n) for w, n in words.most_common(per_task) if len(w) <= 64]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in top], pa.string()),
                                          "n": pa.array([n for _, n in top], pa.int64())})

    tallies = docs.select(text_col).mapInArrow(tally, "word string, n long")
    top = (tallies.groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(size))
    return [row.word for row in top.select("word").collect()]


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 4096,
                 cache_words: int = 400_000) -> DataFrame:
    """UTF-8 bytes and tokens of each whole text, and whether the tokens exceed ``limit``.

    Returns ``id_col, n_bytes long, n_tokens long, over_limit boolean``, one row per input row.
    Counts are those of ``SentencePieceProcessor.encode``: no begin or end token, and strings that
    look like special tokens are ordinary text. A null text counts as empty: 0 bytes, 0 tokens.
    Null and repeated ids are passed through. ``model_path`` is read on the driver.
    """
    from sentencepiece import SentencePieceProcessor

    spark = docs.sparkSession
    prepare(spark)
    with open(model_path, "rb") as f:
        model = f.read()
    words = frequent_words(docs, text_col)
    encoded = SentencePieceProcessor(model_proto=model).encode(words, num_threads=1)
    table = {w: len(ids) for w, ids in zip(words, encoded, strict=True) if w}
    shared = spark.sparkContext.broadcast((model, table))
    key = hash((model_path, id(shared)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _WORKER:
            _WORKER.clear()
            _WORKER[key] = WordLengths(*shared.value, cache_words)
        lengths = _WORKER[key]
        for batch in batches:
            ids, texts = batch.columns
            n = pa.array([lengths.count(t) for t in texts.to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, n], names=["id", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.octet_length(
        F.coalesce(text_col, F.lit(""))).cast("long").alias("n_bytes")).alias("id"), text_col)
    counted = rows.mapInArrow(count, f"id struct<id:{id_type},n_bytes:bigint>, n_tokens long")
    return counted.select(F.col("id.id").alias(id_col), "id.n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
