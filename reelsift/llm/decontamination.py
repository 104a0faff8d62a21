"""Finding passages of benchmark items inside training documents, with DataFrame functions only.

A passage counts when ``window`` consecutive words of an item occur in a document; an item with
fewer words counts as a whole. Each document is scanned once: three words of every window are
hashed and looked up in a fixed-size table of the benchmark's windows, and only windows that the
table lets through are compared, as text, with the broadcast set of benchmark windows.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.common import staged

#: ASCII letters and digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SLOTS = 1 << 18
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark windows above this many bytes are joined by a shuffle instead of a broadcast.
BROADCAST_BYTES = 64 << 20


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def window_text(words: Column, start: Column, length: int) -> Column:
    """``length`` words from the 1-based ``start``, with A-Z in lower case."""
    return F.translate(F.concat_ws(" ", F.slice(words, start, length)), UPPER, LOWER)


def _slot(codes: Column, start: Column, length: int) -> Column:
    """Place of a window in the table, from the codes of its first, middle and last word."""
    at = [F.get(codes, start + k - 1) for k in (0, length // 2, length - 1)]
    return F.pmod(F.xxhash64(*at), F.lit(SLOTS)).cast("int")


def _word_codes(words: Column) -> Column:
    # lower() also folds letters outside A-Z: windows that are equal by the rule stay equal.
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def _starts(words: Column, length: int) -> Column:
    none = F.array().cast("array<int>")
    return F.when(F.size(words) >= length,
                  F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(none)


def benchmark_windows(benchmark: DataFrame, window: int, item_col: str,
                      text_col: str) -> tuple[DataFrame, list[int]]:
    """Distinct windows of all items, and their lengths: ``window`` and those of shorter items.

    The rows hold ``length, passage, slot`` and the ``items`` that have each passage.
    """
    words = words_of(F.col(text_col))
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), words.alias("words"))
             .withColumns({"length": F.least(F.size("words"), F.lit(window)),
                           "codes": _word_codes(F.col("words"))}).where("length > 0 AND item IS NOT NULL"))
    lengths = [r.length for r in items.select("length").distinct().orderBy("length").collect()]
    parts = [items.limit(0).selectExpr("item", "length", "'' AS passage", "0 AS slot")]
    for length in lengths:
        found = F.transform(_starts(F.col("words"), length), lambda i: F.struct(
            window_text(F.col("words"), i, length).alias("passage"),
            _slot(F.col("codes"), i, length).alias("slot")))
        parts.append(items.where(F.col("length") == length)
                     .select("item", "length", F.inline(found)))
    out = functools.reduce(DataFrame.unionByName, parts)
    return out.groupBy("length", "passage", "slot").agg(F.collect_set("item").alias("items")), lengths


def _covered(spans: Column) -> Column:
    """Number of words inside any of the sorted ``(start, length)`` spans."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(1).alias("free"))

    def add(acc: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(end - F.greatest(span["start"], acc["free"]), F.lit(0))
        return F.struct((acc["n"] + new).alias("n"), F.greatest(end, acc["free"]).alias("free"))

    return F.aggregate(spans, zero, add, lambda acc: acc["n"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id",
                            benchmark_text_col: str = "text") -> DataFrame:
    """Words of each document that lie inside a passage shared with the benchmark.

    Words are runs of characters other than ASCII signs, blanks and controls, compared with A-Z in
    lower case. Returns ``id_col, n_words long, spans array<(start, length)>`` (1-based words of
    every shared window), ``n_hit long`` (words inside any span), ``items array<string>`` (sorted
    ids of the items found), one row per input row. Null and empty texts have no words; repeated
    rows and repeated or null ids keep a row each; items without words or with a null id never
    count. The benchmark's windows are broadcast if they are small, and joined by a shuffle else.
    """
    known, lengths = benchmark_windows(benchmark, window, item_col, benchmark_text_col)
    known = staged(known, "benchmark-windows")
    size = known.agg(F.sum(F.octet_length("passage") + 64)).first()[0] or 0
    table = bytearray(SLOTS)
    for row in known.select("slot").distinct().toLocalIterator():  # at most SLOTS rows
        table[row.slot] = 1
    taken = F.lit(bytes(table))

    rows = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        words_of(F.col(text_col)).alias("words"))
            .withColumn("codes", _word_codes(F.col("words"))))
    found = F.array().cast("array<struct<start:int,length:int,passage:string>>")
    for length in lengths:
        let_through = F.filter(_starts(F.col("words"), length), lambda i: F.substring(
            taken, _slot(F.col("codes"), i, length) + 1, F.lit(1)) != F.lit(b"\0"))
        found = F.concat(found, F.transform(let_through, lambda i: F.struct(
            i.alias("start"), F.lit(length).alias("length"),
            window_text(F.col("words"), i, length).alias("passage"))))
    windows = rows.select("row", "id", F.size("words").cast("long").alias("n_words"),
                          F.inline_outer(found))
    known = known.select("length", "passage", "items")
    hits = windows.join(F.broadcast(known) if size <= BROADCAST_BYTES else known,
                        ["length", "passage"], "left")
    span = F.when(F.col("items").isNotNull(), F.struct("start", "length"))
    return (hits.groupBy("row", "id", "n_words")
            .agg(F.array_sort(F.collect_list(span)).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.col("id").alias(id_col), "n_words", "spans",
                    _covered(F.col("spans")).cast("long").alias("n_hit"), "items"))
