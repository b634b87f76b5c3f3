"""Which counts are high enough for a table of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def frequent(counts: DataFrame, n: Column, most: int) -> Column:
    """A condition on the count ``n`` that at most ``most`` rows meet, the most frequent ones.

    It is read from a histogram over eighths of powers of two, so rows with about
    equal counts stay or go together.
    """
    size = F.floor(F.log2(n) * 8)
    total = 0
    for size_class, rows in sorted(counts.groupBy(size.alias("s")).count().collect(), reverse=True):
        total += rows
        if total > most:
            return size > size_class
    return n > 0
