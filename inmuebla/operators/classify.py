"""Quantile classes for maps: breaks, class numbers and labels.

Breaks are the quantiles at ``1/n … (n-1)/n`` of a metric over the cells or zones of a map,
interpolated linearly between order statistics (position ``1 + (m - 1)·p``), which is what
Spark's exact ``percentile`` computes. Map tables hold one row per cell or zone, so their size
is bounded by the study area; the exact aggregate is safe there. For break tables over
unbounded inputs use :func:`approx_breaks` or :mod:`inmuebla.operators.ranking`.

A value's class is ``1 + (number of rounded breaks ≤ value)``: classes are closed on the left,
open at both ends, and tied breaks simply leave some classes empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inmuebla import config

# Decimal places (negative: tens, hundreds) to which each metric's breaks are rounded.
ROUND_DIGITS = {
    "avg_price": -2, "avg_surf": -2, "price_m2": -2,
    "nb_offers": 0, "offers_km2": 0,
    "part_ter": 4, "part_dep": 4, "part_cas": 4,
}

# Unit shown after the bounds in class labels.
UNITS = {
    "avg_price": " $", "avg_surf": " m²", "nb_offers": " offres", "price_m2": " $/m²",
    "offers_km2": " offres/km²", "part_ter": " % de terrains", "part_dep": " % d'appartements",
    "part_cas": " % de maisons",
}

METRICS = list(ROUND_DIGITS)


def probabilities(n: int = config.NB_CLASSES, ends: bool = False) -> list[float]:
    """Levels k/n for k = 1…n-1 (with ``ends``, k = 0…n)."""
    ks = range(0, n + 1) if ends else range(1, n)
    return [k / n for k in ks]


def round_break(value: Column, metric: Column | str) -> Column:
    """Round half-to-even to the metric's precision (a literal name or a ``metric`` column)."""
    if isinstance(metric, str):
        if metric not in ROUND_DIGITS:
            raise ValueError(f"unknown metric {metric!r}")
        return F.bround(value, ROUND_DIGITS[metric])
    out = None
    for name, digits in ROUND_DIGITS.items():
        out = (F.when(metric == name, F.bround(value, digits)) if out is None
               else out.when(metric == name, F.bround(value, digits)))
    return out


def exact_breaks(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 n: int = config.NB_CLASSES, ends: bool = False) -> DataFrame:
    """Per group, the array of exact quantiles of ``value_col`` at k/n (see :func:`probabilities`)."""
    probs = probabilities(n, ends)
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols).agg(F.percentile(F.col(value_col), probs).alias("breaks")))


def approx_breaks(df: DataFrame, group_cols: Sequence[str], value_col: str,
                  n: int = config.NB_CLASSES, accuracy: int = 10_000) -> DataFrame:
    """Per group, approximate quantiles at k/n; each is a value of the group whose rank
    fraction is within ``1/accuracy`` of its level. Memory per group is bounded by the
    accuracy, not by the group's size."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols)
            .agg(F.percentile_approx(F.col(value_col).cast("double"), probabilities(n), accuracy).alias("breaks")))


def class_of(value: Column, breaks: Column) -> Column:
    """``1 + count(breaks ≤ value)``."""
    return (F.size(F.filter(breaks, lambda b: b <= value)) + 1).cast("int")


def with_classes(df: DataFrame, group_cols: Sequence[str], value_col: str, metric: Column | str,
                 n: int = config.NB_CLASSES, breaks_from: DataFrame | None = None,
                 rounded: bool = True) -> DataFrame:
    """Add ``breaks`` (rounded) and ``class_id`` per group.

    Breaks come from ``breaks_from`` when given (for example the 2023 cells, to show 2015 on
    the same scale), joined on ``group_cols``; otherwise from ``df`` itself. The break table
    has one row per group, a small dimension, and is broadcast.
    """
    src = df if breaks_from is None else breaks_from
    b = exact_breaks(src, group_cols, value_col, n)
    if rounded:
        if isinstance(metric, str):
            b = b.withColumn("breaks", F.transform("breaks", lambda x: round_break(x, metric)))
        else:
            b = b.withColumn("breaks", F.transform("breaks", lambda x: round_break(x, F.col("metric"))))
    joined = df.crossJoin(F.broadcast(b)) if not group_cols else df.join(F.broadcast(b), list(group_cols), "left")
    return joined.withColumn("class_id", class_of(F.col(value_col), F.col("breaks")))


def plain_number(c: Column, digits: int) -> Column:
    """Format a rounded number in plain digits (no exponent, no separators)."""
    scale = max(digits, 0)
    return c.cast(f"decimal(38,{scale})").cast("string")


def class_label(class_id: Column, breaks: Column, metric: str, n: int = config.NB_CLASSES,
                masked: Column | None = None, low: Column | None = None) -> Column:
    """Text labels: '1. Moins de b1', 'k. Entre b(k-1) et bk', 'n. Plus de b(n-1)', plus unit.

    Shares are shown as percentages. For offer counts the first class reads 'Entre min et b1'
    (``low`` gives the minimum). ``masked`` rows read '0. Pas assez de valeurs'.
    """
    unit = UNITS[metric]
    digits = ROUND_DIGITS[metric]
    share = metric.startswith("part_")

    def fmt(x: Column) -> Column:
        return plain_number(F.bround(x * 100.0, 2), 2) if share else plain_number(x, digits)

    lo_suffix = " %" if share else ""
    k = class_id
    lo = F.try_element_at(breaks, (k - 1).cast("int"))
    hi = F.try_element_at(breaks, k.cast("int"))
    first = (F.concat(F.lit("1. Entre "), fmt(low), F.lit(" et "), fmt(F.element_at(breaks, 1)), F.lit(unit))
             if metric == "nb_offers" and low is not None
             else F.concat(F.lit("1. Moins de "), fmt(F.element_at(breaks, 1)), F.lit(unit)))
    label = (F.when(k == 1, first)
             .when(k == n, F.concat(F.lit(f"{n}. Plus de "), fmt(F.element_at(breaks, n - 1)), F.lit(unit)))
             .otherwise(F.concat(k.cast("string"), F.lit(". Entre "), fmt(lo), F.lit(lo_suffix), F.lit(" et "),
                                 fmt(hi), F.lit(unit))))
    if masked is not None:
        label = F.when(masked, F.lit(config.MASKED_LABEL)).otherwise(label)
    return label


def mask_low_support(df: DataFrame, nb_min: int, count_col: str = "nb_offers", class_col: str = "class_id",
                     label_col: str | None = None) -> DataFrame:
    """Class 0 (and the masked label) for rows with fewer than ``nb_min`` offers.

    Applied after classing, so masked rows still count towards the breaks.
    """
    masked = F.col(count_col) < nb_min
    out = df.withColumn(class_col, F.when(masked, F.lit(0)).otherwise(F.col(class_col)).cast("int"))
    if label_col:
        out = out.withColumn(label_col, F.when(masked, F.lit(config.MASKED_LABEL)).otherwise(F.col(label_col)))
    return out


def gradient_stops(df: DataFrame, value_col: str) -> DataFrame:
    """Colour-ramp stops: midpoints of adjacent distinct values, rescaled to [0, 1].

    For map tables (one row per cell or zone): the ordering window runs over the distinct
    values of the whole table in one task.
    """
    vals = df.select(F.col(value_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    w = Window.orderBy("_v")
    mids = (vals.select(F.row_number().over(w).alias("k"), ((F.col("_v") + F.lead("_v").over(w)) / 2.0).alias("midpoint"))
            .where(F.col("midpoint").isNotNull()))
    every = Window.partitionBy(F.lit(1))
    lo, hi, cnt = F.min("midpoint").over(every), F.max("midpoint").over(every), F.count(F.lit(1)).over(every)
    return mids.select(F.col("k").cast("int"), "midpoint", F.when(cnt > 1, (F.col("midpoint") - lo) / (hi - lo)).alias("stop"))
