"""Hash buckets of tokens, equal to MLlib's ``HashingTF`` indices.

``HashingTF`` keeps its buckets inside vectors, which a DataFrame cannot
unnest, and SQL ``hash()`` uses an older MurmurHash3 tail that disagrees with
it on most tokens.  The two UDFs below compute the same 32-bit
MurmurHash3 (x86 variant, seed 42, UTF-8 bytes, non-negative modulo) with
numpy over whole Arrow batches, so bucket numbers become ordinary columns that
Spark can explode, group and join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_BUCKETS = 10000
HASH_SEED = 42
# Texts whose words are counted at once.
ROWS_AT_ONCE = 500

_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def murmur3_32(words, seed: int = HASH_SEED) -> np.ndarray:
    """Signed 32-bit MurmurHash3 (x86) of each string's UTF-8 bytes."""
    encoded = [w.encode("utf-8") for w in words]
    n = len(encoded)
    if n == 0:
        return np.zeros(0, dtype=np.int32)
    lens = np.fromiter((len(b) for b in encoded), dtype=np.int64, count=n)
    buf = np.frombuffer(b"".join(encoded) + b"\0\0\0\0", dtype=np.uint8).astype(np.uint32)
    offs = np.zeros(n, dtype=np.int64)
    np.cumsum(lens[:-1], out=offs[1:])
    nblocks = lens // 4
    h = np.full(n, np.uint32(seed), dtype=np.uint32)
    with np.errstate(over="ignore"):
        # Longest words first, so the words still holding block i are a prefix.
        order = np.argsort(-nblocks, kind="stable")
        remaining = nblocks[order]
        i = 0
        while True:
            active = order[: int(np.searchsorted(-remaining, -i, side="left"))]
            if active.size == 0:
                break
            base = offs[active] + 4 * i
            k = buf[base] | (buf[base + 1] << 8) | (buf[base + 2] << 16) | (buf[base + 3] << 24)
            k = _rotl(k * _C1, 15) * _C2
            x = _rotl(h[active] ^ k, 13)
            h[active] = x * np.uint32(5) + np.uint32(0xE6546B64)
            i += 1
        tail = lens & 3
        tbase = offs + 4 * nblocks
        k = np.zeros(n, dtype=np.uint32)
        k = np.where(tail >= 3, k ^ (buf[tbase + 2] << 16), k)
        k = np.where(tail >= 2, k ^ (buf[tbase + 1] << 8), k)
        k = np.where(tail >= 1, k ^ buf[tbase], k)
        k = _rotl(k * _C1, 15) * _C2
        h = np.where(tail >= 1, h ^ k, h)
        h ^= lens.astype(np.uint32)
        h ^= h >> np.uint32(16)
        h *= np.uint32(0x85EBCA6B)
        h ^= h >> np.uint32(13)
        h *= np.uint32(0xC2B2AE35)
        h ^= h >> np.uint32(16)
    return h.view(np.int32)


def bucket_of(words, num_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Non-negative bucket of each word, as ``HashingTF.indexOf`` gives it."""
    return np.mod(murmur3_32(words).astype(np.int64), num_buckets).astype(np.int32)


def token_bucket(token: str | Column, num_buckets: int = NUM_BUCKETS) -> Column:
    """Bucket of a string column (null stays null)."""

    @F.pandas_udf("int")
    def _bucket(s: pd.Series) -> pd.Series:
        out = pd.Series(pd.array([None] * len(s), dtype="Int32"), index=s.index)
        mask = s.notna().to_numpy()
        if mask.any():
            codes, uniq = pd.factorize(s[mask].to_numpy())
            out[mask] = bucket_of(uniq, num_buckets)[codes]
        return out

    return _bucket(F.col(token) if isinstance(token, str) else token)


def count_in_buckets(lists: pa.Array, num_buckets: int = NUM_BUCKETS) -> pa.Array:
    """Buckets and counts of each list of words."""
    # Hash each distinct word once; the words stay in Arrow, where they take little memory.
    words = lists.flatten().dictionary_encode()
    buckets = bucket_of(words.dictionary.to_pylist(), num_buckets)[words.indices.to_numpy()].astype(np.int64)
    rows = np.repeat(np.arange(len(lists), dtype=np.int64), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    keys, counts = np.unique(rows * num_buckets + buckets, return_counts=True)
    offsets = pa.array(np.searchsorted(keys, np.arange(len(lists) + 1) * num_buckets), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(keys % num_buckets, pa.int32())),
                                       pa.ListArray.from_arrays(offsets, pa.array(counts, pa.float64()))], ["buckets", "counts"])


def hashed_counts(tokens: str | Column, num_buckets: int = NUM_BUCKETS) -> Column:
    """Per-row term counts in hash buckets, as struct<buckets array<int>, counts array<double>>.

    Buckets are ascending and distinct within a row; colliding tokens add up.
    This equals the sparse vector that ``HashingTF`` builds for the same row.
    """

    @F.arrow_udf("struct<buckets:array<int>,counts:array<double>>")
    def _counts(lists: pa.Array) -> pa.Array:
        return pa.concat_arrays([count_in_buckets(lists.slice(at, ROWS_AT_ONCE), num_buckets) for at in range(0, max(len(lists), 1), ROWS_AT_ONCE)])

    return _counts(F.col(tokens) if isinstance(tokens, str) else tokens)
