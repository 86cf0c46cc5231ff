"""Bootstrap sums: what totals come to if the rows were drawn anew, many times over.

In a resample, a row is drawn a Poisson number of times with mean one. That is what drawing as many
rows as there are, with replacement, comes to for all but the total, which ratios of sums don't depend
on. The draws follow from a hash of the row, so tasks need not know of each other, sums add up across
them, and reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _draws_by_hash() -> np.ndarray:
    """The number of draws for each 16-bit hash: Poisson with mean one, by its distribution function."""
    reached = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    return np.searchsorted(reached, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


def _hashes(rows: np.ndarray, resamples: int) -> np.ndarray:
    """A 16-bit hash for every row and resample; four of them come from one 64-bit mix."""
    steps = np.arange(1, resamples // 4 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = rows.astype(np.int64).view(np.uint64)[:, None] + steps[None, :]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.uint16)


def resampled_sums(rows: DataFrame, groups: Sequence[str], ids: Sequence[str], values: Sequence[str], resamples: int = 2000) -> DataFrame:
    """Per group and ``resample``, the sums of ``values`` over the rows drawn.

    ``resamples`` is a multiple of 4. ``ids`` tell rows apart. A task keeps one line of sums per group
    that it meets, so groups must be few (zones, not offers); a group may hold any number of rows.
    """
    groups, values = list(groups), list(values)
    hashed = rows.select(*groups, F.xxhash64(*ids).alias("_row"), *[F.col(v).cast("double").alias(v) for v in values])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draws, sums = _draws_by_hash(), {}
        for batch in batches:
            for key, own in batch.groupby(groups, dropna=False, sort=False):
                total = sums.setdefault(key, np.zeros((len(values), resamples)))
                for start in range(0, len(own), 500):  # 8 MB of draws at a time
                    part = own.iloc[start:start + 500]
                    total += part[values].to_numpy().T @ draws[_hashes(part["_row"].to_numpy(), resamples)]
        for key, total in sums.items():
            out = pd.DataFrame(total.T, columns=values)
            for name, value in zip(groups, key):
                out[name] = value
            yield out.assign(resample=np.arange(resamples))[[*groups, "resample", *values]]

    kinds = {f.name: f.dataType.simpleString() for f in hashed.schema}
    schema = ", ".join([*[f"`{g}` {kinds[g]}" for g in groups], "resample int", *[f"`{v}` double" for v in values]])
    return hashed.mapInPandas(add, schema).groupBy(*groups, "resample").agg(*[F.sum(v).alias(v) for v in values])
