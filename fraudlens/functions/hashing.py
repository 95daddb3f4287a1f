"""Portable hashes, written as Spark SQL expressions so they run inside the JVM.

``md5_prefix_hash`` is the first 8 hex digits of an MD5 digest read as an unsigned 32-bit number. Every
reproducible choice in the library (samples, splits, folds, seed centers) ranks rows by it, so a result
does not depend on partitioning or row order and can be recomputed in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_hash(text: Column) -> Column:
    """Unsigned 32-bit value of the first 8 hex digits of md5(utf8(text))."""
    return F.conv(F.substring(F.md5(F.encode(text, "UTF-8")), 1, 8), 16, 10).cast("bigint")


def keyed_hash(prefix: str, key: Column) -> Column:
    """``md5_prefix_hash(prefix + decimal text of key)``, e.g. ``keyed_hash('11:', id)``."""
    return md5_prefix_hash(F.concat(F.lit(prefix), key.cast("string")))


def unit_hash(prefix: str, key: Column) -> Column:
    """``keyed_hash`` scaled to [0, 1)."""
    return keyed_hash(prefix, key) / F.lit(float(2 ** 32))
