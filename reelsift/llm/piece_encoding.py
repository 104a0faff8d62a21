"""Encode whole texts as SentencePiece ids with the source bytes of every piece, and decode ids.

A text is normalised through the model's compiled character map, which records where each byte came
from (``character_map``). Running sums of the lengths of the pieces, read through that alignment, give
the span of each piece in the source. Rows never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.character_map import BOUNDARY, CharacterMap
from reelsift.llm.common import portions
from reelsift.session import prepare


class PieceEncoder:
    """A SentencePiece model that reads texts normalised by ``CharacterMap``."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if (not rules.escape_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix
                or any(p.type == p.USER_DEFINED for p in spec.pieces)):
            raise ValueError("takes models that mark spaces before words and have no pieces set by users")
        self.characters = CharacterMap(rules)
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.model = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.size = np.array([len(p.piece.replace(BOUNDARY, " ").encode()) for p in spec.pieces])
        self.kind = np.array([p.type for p in spec.pieces])
        self.byte = np.array([int(p.piece[1:-1], 16) if p.type == p.BYTE else 0 for p in spec.pieces])
        self.byte_kind, self.unknown_kind = spec.SentencePiece.BYTE, spec.SentencePiece.UNKNOWN

    def _lengths(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Bytes that each piece covers. Of a character written as several bytes, the last has them all."""
        lengths, kinds = self.size[ids], self.kind[ids]
        if (kinds == self.unknown_kind).any():
            return np.array([p.end - p.begin for p in self.model.encode(text, return_type="proto").pieces])
        single = np.flatnonzero(kinds == self.byte_kind)
        if len(single):
            value = self.byte[ids[single]]
            first = np.flatnonzero((value & 0xC0) != 0x80)
            width = 1 + sum((value[first] >= least).astype(int) for least in (0xC0, 0xE0, 0xF0))
            lengths[single] = 0
            lengths[single[first + width - 1]] = width
        return lengths

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces, and the first byte of each and the one after its last in UTF-8."""
        text, origin = self.characters.normalize(text or "")
        ids = np.array(self.model.encode(text), np.int64)
        ends = np.cumsum(self._lengths(text, ids))
        return ids, origin[np.append(0, ends)[:-1]], origin[ends]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int32)))


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``id_col, ids array<int>, starts array<int>, ends array<int>``.

    Ids are those of ``SentencePieceProcessor.encode`` without begin, end or sampling; piece ``k``
    comes from the UTF-8 bytes ``starts[k]`` to ``ends[k] - 1`` of the text as it was given. Bytes that
    normalisation dropped belong to no piece. A null or empty text has no pieces. Null and repeated ids
    are passed through, one row for each input row. ``model_path`` is read on the driver.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(model_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceEncoder(shared.value)
        for batch in portions(batches):
            found = [pieces.encode(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(_lists, zip(*found))],
                                             names=["id", "ids", "starts", "ends"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, ids array<int>, starts array<int>, ends array<int>"
                           ).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Replace the lists of ids in ``ids_col`` by their texts, as ``SentencePieceProcessor.decode`` gives them.

    All other columns stay. Null and empty lists give an empty text; a null id in a list or one outside
    the vocabulary fails.
    """
    spark = encoded.sparkSession
    prepare(spark)
    with open(model_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=shared.value)
        for batch in portions(batches):
            texts = [model.decode(ids) if ids else "" for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    rest = [c for c in encoded.columns if c != ids_col]
    row = F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)), F.lit(0).alias("end"))
    rows = encoded.select(row.alias("row"), F.col(ids_col).alias("ids"))
    texts = rows.mapInArrow(decode, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return texts.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(rest)), F.col("text").alias(text_col))
