"""Conversions between binary record fields and typed columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2147483648
_TWO_32 = 4294967296


def be_int32(b: Column) -> Column:
    """A 4-byte big-endian signed integer; null for null or any other length."""
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = unsigned.bitwiseXOR(F.lit(_TWO_31)) - F.lit(_TWO_31)
    return F.when(F.octet_length(b) == 4, signed.cast("int"))


def is_int32_bytes(b: Column) -> Column:
    """True when a non-null value has exactly four bytes."""
    return b.isNotNull() & (F.octet_length(b) == 4)


def int32_be(n: Column) -> Column:
    """Write an integer as 4 big-endian bytes (null stays null)."""
    masked = n.cast("bigint").bitwiseAND(F.lit(_TWO_32 - 1))
    return F.unhex(F.lpad(F.hex(masked), 8, "0"))


def int64_be(n: Column) -> Column:
    """Write a long as 8 big-endian bytes (null stays null)."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def be_int64(b: Column) -> Column:
    """An 8-byte big-endian signed long; null for any other length."""
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))


def utf8_bytes(s: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return F.encode(s, "UTF-8")


# 32-bit murmur2 of the common producer partitioner: seed and mixing constant.
MURMUR2_SEED = 0x9747B28C
MURMUR2_M = 0x5BD1E995
_MASK32 = 0xFFFFFFFF


def _murmur2_batch(keys: pd.Series) -> pd.Series:
    """Vectorized murmur2 over one Arrow batch: keys of equal length hash together."""
    out = np.zeros(len(keys), dtype=np.int64)
    present = keys.notna().to_numpy()
    if not present.any():
        return pd.Series(out, dtype="Int32").where(present, None)
    data = keys[present].map(bytes)
    lengths = data.map(len).to_numpy()
    pos = np.flatnonzero(present)
    m, mask = np.uint64(MURMUR2_M), np.uint64(_MASK32)
    for n in np.unique(lengths):
        rows = lengths == n
        block = np.frombuffer(b"".join(data[rows]), dtype=np.uint8)
        arr = block.reshape(-1, n).astype(np.uint64) if n else np.zeros((rows.sum(), 0), np.uint64)
        h = np.full(arr.shape[0], (MURMUR2_SEED ^ int(n)) & _MASK32, dtype=np.uint64)
        for i in range(n // 4):
            k = (arr[:, 4 * i] | (arr[:, 4 * i + 1] << np.uint64(8)) | (arr[:, 4 * i + 2] << np.uint64(16))
                 | (arr[:, 4 * i + 3] << np.uint64(24)))
            k = (k * m) & mask
            k ^= k >> np.uint64(24)
            k = (k * m) & mask
            h = ((h * m) & mask) ^ k
        base, rest = n & ~3, n % 4
        if rest >= 3:
            h ^= arr[:, base + 2] << np.uint64(16)
        if rest >= 2:
            h ^= arr[:, base + 1] << np.uint64(8)
        if rest >= 1:
            h ^= arr[:, base]
            h = (h * m) & mask
        h ^= h >> np.uint64(13)
        h = (h * m) & mask
        h ^= h >> np.uint64(15)
        signed = h.astype(np.int64)
        signed[signed >= 2 ** 31] -= 2 ** 32
        out[pos[rows]] = signed
    return pd.Series(out, dtype="Int32").where(present, None)


def murmur2(b: Column) -> Column:
    """32-bit murmur2 of a byte string (seed 0x9747b28c), as a signed INT.

    Spark has no byte-level access to binary values inside generated code, so
    the hash runs as an Arrow-batched pandas UDF with NumPy arithmetic over all
    keys of one length at a time.
    """
    return F.pandas_udf(_murmur2_batch, "int")(b)


def positive_mod(h: Column, n: int) -> Column:
    """``(h & 0x7fffffff) % n`` as in the producer partitioner."""
    return (h.cast("bigint").bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(n)).cast("int")
