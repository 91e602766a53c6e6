"""Small helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """A column by its exact name, also when the name holds dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, **values: Column) -> DataFrame:
    """The whole row as one struct ``row``, beside named values computed from it.

    Whatever columns a table brings along, they cannot clash with an operator's own names.
    """
    return df.select(F.struct(*[column(c) for c in df.columns]).alias("row"), *[v.alias(k) for k, v in values.items()])


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
