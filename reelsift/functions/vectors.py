"""Dense vectors: the default hashing encoder, model projection and normalisation.

Texts are cut into tokens by built-in expressions. Hashing, the scatter into a dense vector and the matrix
product run in Python, over whole Arrow batches with NumPy: a batch's distinct tokens are hashed once each
(no per-row Python).

Default encoder (signed feature hashing, Weinberger et al. 2009): lower-case the text, take each
maximal run of Unicode letters and digits as a token, let ``x`` be the hex MD5 of its UTF-8 bytes,
and add 1 to slot ``int(x[0:8], 16) mod dim`` when ``x[8]`` is an even hex digit, else subtract 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

DEFAULT_DIM = 384
ROWS_HELD = 2048  # rows that a task holds as full vectors
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _hashed(tokens: pa.Array, dim: int) -> pa.Array:
    """Codes of lists of tokens; NULL lists stay NULL."""
    found = tokens.flatten().dictionary_encode()
    hashes = [md5(t).digest() for t in found.dictionary.cast(pa.binary()).to_pylist()]
    codes = np.array([int.from_bytes(h[:4], "big") % dim * 2 + (h[4] >> 4) % 2 for h in hashes], np.int32)
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[found.indices.to_numpy()], pa.int32()),
                                    mask=tokens.is_null() if tokens.null_count else None)


def token_codes(text: Column, dim: int = DEFAULT_DIM) -> Column:
    """Per token, ``2 * slot + (1 if the sign is negative else 0)`` as an int array."""
    def code(tokens: pa.Array) -> pa.Array:
        return _hashed(tokens, dim)

    return F.arrow_udf(code, "array<int>")(_tokens(text))


def _list_to_matrix(arr: pa.Array, dim: int) -> np.ndarray:
    """A list<double|float> Arrow array of equal-length rows as an (n, dim) matrix (nulls -> 0)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    out = np.zeros((n, dim), dtype=np.float64)
    if n == 0:
        return out
    offsets = arr.offsets.to_numpy()
    values = arr.values.to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(offsets)
    if arr.null_count:
        lengths = np.where(arr.is_null().to_numpy(zero_copy_only=False), 0, lengths)
    if np.all(lengths == dim):
        start = offsets[0]
        return values[start:start + n * dim].reshape(n, dim).copy()
    for i in range(n):
        m = min(int(lengths[i]), dim)
        out[i, :m] = values[offsets[i]:offsets[i] + m]
    return out


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a bounded number at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_HELD):
            yield batch.slice(start, ROWS_HELD)


def _matrix_to_list(mat: np.ndarray) -> pa.Array:
    n, dim = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * dim, dim, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.reshape(-1), type=pa.float64()))


def _codes_to_matrix(codes: pa.Array, dim: int) -> np.ndarray:
    if isinstance(codes, pa.ChunkedArray):
        codes = codes.combine_chunks()
    n = len(codes)
    out = np.zeros((n, dim), dtype=np.float64)
    if n == 0:
        return out
    offsets = codes.offsets.to_numpy()
    flat = codes.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
    rows = np.repeat(np.arange(n), np.diff(offsets))
    if codes.null_count:
        keep = ~np.repeat(codes.is_null().to_numpy(zero_copy_only=False), np.diff(offsets))
        rows, flat = rows[keep], flat[keep]
    signs = np.where(flat % 2 == 0, 1.0, -1.0)
    return np.bincount(rows * dim + flat // 2, signs, n * dim).astype(np.float64, copy=False).reshape(n, dim)  # counts of nothing are integers


def normalize_rows(mat: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", mat, mat))
    safe = np.where(norms > 0, norms, 1.0)
    return mat / safe[:, None]


@dataclass
class Projection:
    """A learned ``dim x dim`` linear map applied to base vectors, with its version."""
    version: int
    weights: np.ndarray | None  # None means the identity

    def apply(self, mat: np.ndarray) -> np.ndarray:
        return mat if self.weights is None else mat @ self.weights.T


IDENTITY = Projection(version=0, weights=None)


class HashingEncoder:
    """Signed feature hashing into ``dim`` slots; any encoder with ``embed`` can replace it."""

    def __init__(self, dim: int = DEFAULT_DIM):
        if not isinstance(dim, int) or dim <= 0:
            raise ValueError("dim must be a positive integer")
        self.dim = dim

    def embed(self, df: DataFrame, text_col: str, out_col: str = "embedding",
              projection: Projection | None = None, normalize: bool = False) -> DataFrame:
        """Add ``out_col`` (array<double>): base vector, optionally projected and unit-scaled."""
        return self.embed_columns(df, [(text_col, out_col)], projection, normalize)

    def embed_columns(self, df: DataFrame, pairs: list[tuple[str, str]],
                      projection: Projection | None = None,
                      normalize: bool = False) -> DataFrame:
        """Embed several text columns in one Arrow pass: ``pairs`` of (text column, out column)."""
        dim = self.dim
        weights = None
        if projection is not None and projection.weights is not None:
            if projection.weights.shape != (dim, dim):
                raise ValueError(f"model weights must be {dim} x {dim}")
            weights = df.sparkSession.sparkContext.broadcast(projection.weights.astype(np.float64))
        outs = [o for _, o in pairs]
        staged = df
        for i, (text_col, _) in enumerate(pairs):
            staged = staged.withColumn(f"__tokens{i}", _tokens(F.col(text_col)))
        keep = [f for f in df.schema.fields if f.name not in outs]
        out_schema = StructType(keep + [StructField(o, ArrayType(DoubleType())) for o in outs])
        names = [f.name for f in keep]

        def run(batches):
            w = weights.value if weights is not None else None
            for rb in in_parts(batches):
                vecs = []
                for i in range(len(pairs)):
                    mat = _codes_to_matrix(_hashed(rb.column(f"__tokens{i}"), dim), dim)
                    if w is not None:
                        mat = mat @ w.T
                    if normalize:
                        mat = normalize_rows(mat)
                    vecs.append(_matrix_to_list(mat))
                cols = [rb.column(c) for c in names] + vecs
                yield pa.RecordBatch.from_arrays(cols, names=names + outs)

        return staged.mapInArrow(run, out_schema)

    def embed_sparse(self, df: DataFrame, text_col: str, projection: Projection) -> DataFrame:
        """Add ``slots``, ``factors`` and ``length``: unit vectors as the few entries that the projection makes them from.

        They are those of the base vector, with the length that it has once projected; see :func:`full_vectors`.
        """
        dim, names = self.dim, df.columns
        weights = df.sparkSession.sparkContext.broadcast(projection.weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rb in in_parts(batches):
                base = _codes_to_matrix(_hashed(rb.column("__tokens"), dim), dim)
                yield pa.RecordBatch.from_arrays([*(rb.column(c) for c in names), *sparse_rows(base, weights.value)],
                                                 names=[*names, "slots", "factors", "length"])

        schema = StructType([*df.schema.fields, StructField("slots", ArrayType(IntegerType())),
                             StructField("factors", ArrayType(DoubleType())), StructField("length", DoubleType())])
        return df.withColumn("__tokens", _tokens(F.col(text_col))).mapInArrow(run, schema)


def sparse_rows(base: np.ndarray, weights: np.ndarray | None, scale: bool = True) -> tuple[pa.Array, pa.Array, pa.Array]:
    """``slots, factors`` of the entries of each row that are not 0, and the ``length`` of the row once projected.

    Without ``scale`` the lengths count as 1.
    """
    length = np.ones(len(base))
    if scale:
        turned = base if weights is None else base @ weights.T
        length = np.sqrt(np.einsum("ij,ij->i", turned, turned))
    row, slot = np.nonzero(base * (length > 0)[:, None])
    ends = pa.array(np.searchsorted(row, np.arange(len(base) + 1)), pa.int32())
    return (pa.ListArray.from_arrays(ends, pa.array(slot, pa.int32())),
            pa.ListArray.from_arrays(ends, pa.array(base[row, slot])), pa.array(length))


def full_vectors(df: DataFrame, projection: Projection, dim: int = DEFAULT_DIM) -> DataFrame:
    """Replace ``slots``, ``factors`` and ``length`` by ``embedding``. Where ``slots`` is NULL, the factors are the vector itself."""
    names = [c for c in df.columns if c not in ("slots", "factors", "length")]
    weights = df.sparkSession.sparkContext.broadcast(projection.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in in_parts(batches):
            slots, factors = rb.column("slots"), rb.column("factors")
            if slots.null_count:
                vectors = factors
            else:
                rows = np.repeat(np.arange(rb.num_rows), pc.list_value_length(slots).to_numpy())
                base = np.zeros((rb.num_rows, dim))
                base[rows, slots.flatten().to_numpy()] = factors.flatten().to_numpy()
                turned, length = base if weights.value is None else base @ weights.value.T, rb.column("length").to_numpy()
                vectors = _matrix_to_list(turned / np.where(length > 0, length, 1.0)[:, None])
            yield pa.RecordBatch.from_arrays([*(rb.column(c) for c in names), vectors], names=[*names, "embedding"])

    return df.mapInArrow(run, StructType([*(df.schema[c] for c in names), StructField("embedding", ArrayType(DoubleType()))]))


def project_and_normalize(df: DataFrame, vec_col: str, projection: Projection,
                          out_col: str | None = None) -> DataFrame:
    """Apply a projection to a vector column and scale each row to unit length."""
    out_col = out_col or vec_col
    weights = None
    if projection.weights is not None:
        weights = df.sparkSession.sparkContext.broadcast(projection.weights.astype(np.float64))
    keep = [f for f in df.schema.fields if f.name != out_col]
    names = [f.name for f in keep]
    out_schema = StructType(keep + [StructField(out_col, ArrayType(DoubleType()))])

    def run(batches):
        w = weights.value if weights is not None else None
        for rb in in_parts(batches):
            col = rb.column(vec_col)
            dim = w.shape[0] if w is not None else _row_width(col)
            mat = _list_to_matrix(col, dim)
            if w is not None:
                mat = mat @ w.T
            cols = [rb.column(c) for c in names] + [_matrix_to_list(normalize_rows(mat))]
            yield pa.RecordBatch.from_arrays(cols, names=names + [out_col])

    return df.mapInArrow(run, out_schema)


def _row_width(col: pa.Array) -> int:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    if len(col) == 0:
        return 0
    return int(np.max(np.diff(col.offsets.to_numpy())))


def l2_normalized(v: Column) -> Column:
    """``v`` divided by its Euclidean length; a zero vector stays zero (built-in expressions)."""
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
    # Bound as a value: named in the inner function, the sum would be taken again for each entry.
    return F.transform(F.array(norm), lambda n: F.when(n > 0, F.transform(v, lambda x: x / n)).otherwise(v))[0]


def truncated(v: Column, dim: int) -> Column:
    """The first ``dim`` values of ``v``, not rescaled; shorter vectors are kept whole."""
    if not isinstance(dim, int) or dim <= 0:
        raise ValueError("dim must be a positive integer")
    return F.slice(v, 1, dim)
