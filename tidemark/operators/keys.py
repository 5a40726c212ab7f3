"""Content-hash keys for keyless rows, and an audit of the keys they share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import joined_key, null_safe_key, value_text


def content_key(df: DataFrame, cols: Sequence[str], name: str = "trip_id", *, null_safe: bool = False) -> DataFrame:
    """``df`` with a content-hash key as its first column.

    The key is the hex SHA-256 of the columns' canonical text (UTC times, shortest doubles,
    plain integers) joined by ``|``. By default NULLs are skipped, so rows whose non-NULL values
    render alike share a key; with ``null_safe`` every field is length-prefixed and NULL is
    marked, so two rows share a key exactly when all values are equal. Identical rows always
    share a key: keying does not deduplicate. A pure projection, with no shuffle.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = [value_text(F.col(c), types[c]) for c in cols]
    key = null_safe_key(texts) if null_safe else joined_key(texts)
    return df.select(key.alias(name), *[F.col(c) for c in df.columns if c != name])


def key_collisions(keyed: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows: ``key, n_rows, n_variants``.

    ``n_variants`` counts the distinct rows (NULL equal to NULL) behind a key: above 1 is a
    collision of different rows, 1 is repeats of one row. Two partial aggregations, so a key
    held by a huge number of rows is combined map-side.
    """
    variants = keyed.groupBy(key, *cols).agg(F.count(F.lit(1)).alias("n"))
    out = variants.groupBy(key).agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_variants")
    )
    return out.where(F.col("n_rows") >= 2)
