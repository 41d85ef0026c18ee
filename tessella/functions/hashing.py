"""Seeded key hashes that make splits and folds reproducible.

``h(salt, key)`` is the integer value of the first eight hexadecimal digits
of the MD5 digest of the UTF-8 text ``salt + ':' + key``.  It depends only
on the key, never on row order or partitioning, so a split is the same on
any cluster and for any subset of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^32: the range of the eight-hex-digit hash.
HASH_RANGE = 4294967296


def key_hash(salt: str, key: Column) -> Column:
    """``h(salt, key)`` as a bigint in [0, 2^32)."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key).cast("binary"))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def file_key(class_col: str = "class_name", file_col: str = "file_name") -> Column:
    """The key of a corpus file: ``class_name/file_name``, independent of the root."""
    return F.concat(F.col(class_col), F.lit("/"), F.col(file_col))


def is_train(key: Column, train: Column | float, test: Column | float, seed: str = "1234") -> Column:
    """True when the row falls in the train split for weights ``train`` and ``test``."""
    train_c = train if isinstance(train, Column) else F.lit(float(train))
    test_c = test if isinstance(test, Column) else F.lit(float(test))
    return (key_hash(seed, key) / F.lit(HASH_RANGE)) < (train_c / (train_c + test_c))


def fold_of(key: Column, k: Column | int, seed: str = "1234") -> Column:
    """Cross-validation fold in [0, k) of the row with ``key``."""
    k_c = k if isinstance(k, Column) else F.lit(int(k))
    return F.pmod(key_hash(f"fold:{seed}", key), k_c.cast("bigint")).cast("int")
