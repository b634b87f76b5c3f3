"""How tables beside texts are joined to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def small_side(df: DataFrame, most_rows: int = 300_000, most_chars: int = 64 << 20) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``most_rows`` rows and ``most_chars`` characters, otherwise as it is.

    For narrow tables beside texts: the texts then stay where they are.
    """
    size = F.sum(F.char_length(F.to_json(F.struct(*df.columns))))
    rows, chars = df.limit(most_rows + 1).agg(F.count("*"), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(df) if rows <= most_rows and chars <= most_chars else df
