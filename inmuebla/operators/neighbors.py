"""The nearest other points of every point, exactly, by searching rings of grid cells.

Points are ordered along a Z-curve, which keeps near ones together. Among its neighbours on the curve
each point finds a reach: a distance within which there are ``k`` others for certain. All nearer points
then lie in the three by three cells around it whose sides are at least as long, so one equi-join on
cells finds them. Points in sparse places search large cells, but few of them fall into one cell, so
the work follows the number of points.

No place is too hot: of many points at one place only the first ``k + 1`` can be anyone's neighbours,
and the place is searched once for all of them. A dense cell is joined range by range of the curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inmuebla.session import write_through

#: Added to whole metres, so that cell numbers are positive for coordinates of up to 10^9 m.
OFFSET = 1 << 30


def _spread(number: Column) -> Column:
    """Put a zero between any two of the lower 31 bits."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def _distance(a: Column, b: Column) -> Column:
    dx, dy = a["x"] - b["x"], a["y"] - b["y"]
    return F.sqrt(dx * dx + dy * dy)


def _on_curve(points: DataFrame, by: Sequence[str], ids: Sequence[str], value: str) -> DataFrame:
    """Stored points with their ``cell`` of one metre, in the order of the curve, and the ``range`` that they fell in."""
    rows = points.select(F.struct("*").alias("row"), F.struct(*by).alias("group"), F.struct("x", "y").alias("place"),
                         F.struct(*ids).alias("id"), F.col(value).cast("double").alias("value"),
                         *[(F.floor(c) + OFFSET).cast("long").alias(f"i{c}") for c in ("x", "y")])
    rows = rows.withColumn("z", _spread(F.col("ix")).bitwiseOR(F.shiftleft(_spread(F.col("iy")), 1)))
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["group", "z", "id"]
    return write_through(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id()), "points")


def _searches(points: DataFrame, k: int, top: int) -> DataFrame:
    """One row per place: the ``reach`` that is enough, and the ``level`` of the cells to search, with sides of 2^level metres."""
    # Only points of one range are compared. That can make a search wider, never too narrow.
    near = F.collect_list("place").over(Window.partitionBy("range", "group").orderBy("z", "id").rowsBetween(-k, k))
    around = F.array_sort(F.transform("_near", lambda other: _distance(other, F.col("place"))))
    sized = points.withColumn("_near", near).select("group", "place", "ix", "iy", F.coalesce(F.get(around, F.lit(k)), F.lit(float("inf"))).alias("reach"))
    places = sized.groupBy("group", "place", "ix", "iy").agg(F.min("reach").alias("reach"))
    level = F.when(F.col("reach") <= 1, 0).when(F.col("reach") < 2.0 ** top, F.ceil(F.log2("reach") + 1e-9)).otherwise(top)
    return write_through(places.withColumn("level", F.least(level, F.lit(top)).cast("int")), "searches")


def _cell(level: str = "level") -> list[Column]:
    return [F.expr(f"shiftright(ix, {level})").alias("cx"), F.expr(f"shiftright(iy, {level})").alias("cy")]


def with_nearest(points: DataFrame, by: Sequence[str], ids: Sequence[str], value: str, k: int = 10) -> DataFrame:
    """Add ``nearest``: up to ``k`` other points of the same ``by`` group, nearest first.

    ``points`` has ``x`` and ``y`` in metres, not null, and ``ids`` that no two rows share. Entries hold
    ``distance``, ``id`` and ``value``. Equally distant points follow by ``ids``; points at the same place
    are at distance 0 and count one by one. A group with fewer points gives all others; null group
    columns are equal.
    """
    points = _on_curve(points, by, ids, value)
    extent = points.agg(F.max("ix") - F.min("ix"), F.max("iy") - F.min("iy")).first()
    top = (max(extent[0] or 0, extent[1] or 0) + 1).bit_length()  # three such cells in a row hold everything
    searches = _searches(points, k, top)
    levels = [r.level for r in searches.select("level").distinct().collect()] or [top]  # 31 numbers at most
    at_place = Window.partitionBy("group", "place").orderBy("id")
    first = points.withColumn("_n", F.row_number().over(at_place)).where(F.col("_n") <= k + 1)
    found = (first.withColumn("level", F.explode(F.array(*[F.lit(v) for v in levels])))
             .select("group", "level", *_cell(), "range", F.col("place").alias("other"), "id", "value"))
    cell = ["group", "level", "cx", "cy"]
    step = F.sequence(F.lit(-1), F.lit(1))
    wanted = (searches.select("group", "place", "level", "reach", *_cell()).withColumn("_dx", F.explode(step)).withColumn("_dy", F.explode(step))
              .withColumn("cx", F.col("cx") + F.col("_dx")).withColumn("cy", F.col("cy") + F.col("_dy")).drop("_dx", "_dy")
              .join(found.select(*cell, "range").distinct(), cell))
    pairs = wanted.join(found, [*cell, "range"]).withColumn("distance", _distance(F.col("place"), F.col("other"))).where("distance <= reach")
    ranked = pairs.withColumn("_n", F.row_number().over(Window.partitionBy("group", "place").orderBy("distance", "id"))).where(F.col("_n") <= k + 1)
    lists = ranked.groupBy("group", "place").agg(F.array_sort(F.collect_list(F.struct("distance", "id", "value"))).alias("_list"))
    # A place with many points spans several ranges, so its rows don't meet in one task here either.
    lists = lists.join(points.select("group", "place", "range").distinct(), ["group", "place"])
    others = F.slice(F.filter("_list", lambda other: other["id"] != F.col("id")), 1, k)
    return points.join(lists, ["group", "place", "range"]).select("row.*", others.alias("nearest"))
