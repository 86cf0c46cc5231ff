"""Regular and adaptive square grids over the municipal layer, as integer cell keys.

A grid is anchored at the lower-left corner ``(x0, y0)`` of the municipal layer's bounding
box and covers it with ``nx × ny`` squares of side ``s``. A point's cell is
``(floor((x - x0) / s), floor((y - y0) / s))``: cells are half-open, so a point on a shared
edge lies in exactly one cell and cell counts add up. No cell geometry is ever built for the
join; corners are derived from the key when a map needs them.

Cell tables are bounded by the study area (cells per grid, not listings), so they are small
however many listings feed them: every statistic is first reduced to additive partial sums
per finest cell in one partially aggregated shuffle, and all later work runs on those sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inmuebla import config
from inmuebla.functions import geo

# Additive sums kept per cell; every market metric is a ratio of them.
PARTIAL_SUMS = ["nb_offers", "sum_price", "sum_surf", "n_ter", "n_dep", "n_cas"]


def grid_frame(mun_zones: DataFrame) -> DataFrame:
    """One row ``x0, y0, x1, y1``: the bounding box of a prepared zone layer, in metres."""
    return mun_zones.agg(F.min("xmin").alias("x0"), F.min("ymin").alias("y0"),
                         F.max("xmax").alias("x1"), F.max("ymax").alias("y1"))


def _counts(size: float) -> tuple[Column, Column]:
    nx = F.ceil((F.col("x1") - F.col("x0")) / size)
    ny = F.ceil((F.col("y1") - F.col("y0")) / size)
    return nx, ny


def with_cells(points: DataFrame, frame: DataFrame, size: float, cover: float | None = None) -> DataFrame:
    """Add ``ix, iy`` for cells of side ``size``; points outside the grid drop.

    The grid's extent is that of cells of side ``cover`` (default ``size``): an adaptive grid
    keeps the points of its coarse cells and indexes them at a finer size. ``frame`` is the
    one-row table of :func:`grid_frame`; it is broadcast (one row, a proven bound), so
    assigning cells adds no shuffle.
    """
    cover = cover or size
    nx, ny = _counts(cover)
    cx = F.floor((F.col("x") - F.col("x0")) / cover)
    cy = F.floor((F.col("y") - F.col("y0")) / cover)
    f = frame.select("x0", "y0", nx.alias("_nx"), ny.alias("_ny"))
    return (points.crossJoin(F.broadcast(f))
            .where((cx >= 0) & (cx < F.col("_nx")) & (cy >= 0) & (cy < F.col("_ny")))
            .withColumn("ix", F.floor((F.col("x") - F.col("x0")) / size))
            .withColumn("iy", F.floor((F.col("y") - F.col("y0")) / size))
            .drop("x0", "y0", "_nx", "_ny"))


def make_grid(frame: DataFrame, size: float = config.GRID_SIZE) -> DataFrame:
    """Every square of the grid: ``grid_id`` (x varies fastest, from 1), ``ix, iy`` and corners.

    The rows are generated from the one-row frame with two ``explode(sequence)`` calls, so the
    work is spread by Spark like any other generator; the count is the grid's, not the data's.
    """
    nx, ny = _counts(size)
    f = frame.select("x0", "y0", nx.cast("bigint").alias("nx"), ny.cast("bigint").alias("ny"))
    cells = (f.where((F.col("nx") > 0) & (F.col("ny") > 0))
             .withColumn("iy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("ny") - 1)))
             .withColumn("ix", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("nx") - 1))))
    xmin = F.col("x0") + F.col("ix") * float(size)
    ymin = F.col("y0") + F.col("iy") * float(size)
    return cells.select((F.col("iy") * F.col("nx") + F.col("ix") + 1).alias("grid_id"), "ix", "iy",
                        xmin.alias("xmin"), ymin.alias("ymin"),
                        (xmin + float(size)).alias("xmax"), (ymin + float(size)).alias("ymax"))


def partial_sums(assigned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: offer count, price and surface sums, and counts of the three main types."""
    t = F.col("type")
    return assigned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nb_offers"),
        F.sum("price").alias("sum_price"),
        F.sum("surface_grnd").alias("sum_surf"),
        F.count_if(t == config.TYPE_LAND).alias("n_ter"),
        F.count_if(t == config.TYPE_FLAT).alias("n_dep"),
        F.count_if(t == config.TYPE_HOUSE).alias("n_cas"))


def market_metrics(sums: DataFrame, area_m2: Column) -> DataFrame:
    """Turn partial sums into the market metrics of a cell or zone.

    ``price_m2`` is a ratio of means (mean price over mean surface), as the maps define it.
    ``offers_km2`` is offers per square kilometre of ``area_m2``.
    """
    n = F.col("nb_offers")
    avg_price = F.try_divide(F.col("sum_price"), n)
    avg_surf = F.try_divide(F.col("sum_surf"), n)
    return sums.withColumns({
        "avg_price": avg_price,
        "avg_surf": avg_surf,
        "price_m2": F.try_divide(avg_price, avg_surf),
        "offers_km2": F.try_divide(n * 1e6, area_m2),
        "part_ter": F.try_divide(F.col("n_ter"), n),
        "part_dep": F.try_divide(F.col("n_dep"), n),
        "part_cas": F.try_divide(F.col("n_cas"), n),
    }).drop(*PARTIAL_SUMS[1:])


def regular_cells(points: DataFrame, frame: DataFrame, size: float, by: Sequence[str] = ()) -> DataFrame:
    """Market metrics per occupied cell of a regular grid, per ``by`` group."""
    sums = partial_sums(with_cells(points, frame, size), [*by, "ix", "iy"])
    return market_metrics(sums, F.lit(float(size) * float(size))).withColumn("cell_size", F.lit(int(size)))


def split_levels(size_max: float, size_min: float) -> int:
    """Number of halvings from the coarsest to the finest cell size."""
    return max(0, math.ceil(math.log2(size_max / size_min))) if size_min < size_max else 0


def adaptive_sums(points: DataFrame, frame: DataFrame, by: Sequence[str] = (),
                  size_max: float = config.GRID_SIZE, size_min: float = config.GRID_SIZE_MIN,
                  split_at: int = config.SPLIT_AT) -> DataFrame:
    """Partial sums per leaf of the adaptive quadtree grid, per ``by`` group.

    A cell holding ``split_at`` points or more splits into its four half-size children while
    its size exceeds ``size_min``. Without recursion: points are counted once at the finest
    size ``size_max / 2^L``; each finest cell gets its ancestors' counts by window sums over
    ``(ix >> d, iy >> d)``; its leaf is the coarsest ancestor holding fewer than ``split_at``
    points (every coarser one holds more, since a child never holds more than its parent), or
    the finest cell itself. Sums are then re-aggregated per leaf. All windows run over the
    finest-cell table, whose size is bounded by the study area.
    """
    by = list(by)
    levels = split_levels(size_max, size_min)
    fine = size_max / (2 ** levels)
    sums = partial_sums(with_cells(points, frame, fine, cover=size_max), [*by, "ix", "iy"])
    leaf_level = F.lit(0)
    # d = levels is the coarsest size; scan from coarse to fine.
    chosen = None
    for d in range(levels, 0, -1):
        w = Window.partitionBy(*by, F.shiftright("ix", d), F.shiftright("iy", d))
        sums = sums.withColumn(f"_n{d}", F.sum("nb_offers").over(w))
        cond = F.col(f"_n{d}") < split_at
        chosen = F.when(cond, F.lit(d)) if chosen is None else chosen.when(cond, F.lit(d))
    leaf_level = chosen.otherwise(F.lit(0)) if chosen is not None else leaf_level
    sums = sums.withColumn("_d", leaf_level)
    leaves = sums.select(
        *by,
        (F.lit(fine) * F.pow(F.lit(2.0), F.col("_d"))).cast("int").alias("cell_size"),
        F.expr("shiftright(ix, _d)").alias("ix"),
        F.expr("shiftright(iy, _d)").alias("iy"),
        *PARTIAL_SUMS)
    return leaves.groupBy(*by, "cell_size", "ix", "iy").agg(*[F.sum(c).alias(c) for c in PARTIAL_SUMS])


def adaptive_cells(points: DataFrame, frame: DataFrame, by: Sequence[str] = (),
                   size_max: float = config.GRID_SIZE, size_min: float = config.GRID_SIZE_MIN,
                   split_at: int = config.SPLIT_AT) -> DataFrame:
    """Market metrics per leaf of the adaptive grid (``cell_size`` per leaf)."""
    sums = adaptive_sums(points, frame, by, size_max, size_min, split_at)
    area = F.col("cell_size").cast("double") * F.col("cell_size").cast("double")
    return market_metrics(sums, area)


def child_cells(points: DataFrame, frame: DataFrame, parent_size: float = config.GRID_SIZE,
                split_at: int = config.SPLIT_AT) -> DataFrame:
    """Occupied half-size cells whose parent cell holds ``split_at`` points or more.

    Parents are counted on their own grid and children on theirs (each drops the points
    outside its extent); children keep a semi-join on ``(ix >> 1, iy >> 1)``, an equi-join on
    integer keys of two cell tables rather than a geometric test.
    """
    child = with_cells(points, frame, parent_size / 2).groupBy("ix", "iy").agg(F.count(F.lit(1)).alias("nb_points"))
    child = child.withColumns({"parent_ix": F.shiftright("ix", 1), "parent_iy": F.shiftright("iy", 1)})
    parents = (with_cells(points, frame, parent_size)
               .groupBy(F.col("ix").alias("parent_ix"), F.col("iy").alias("parent_iy")).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") >= split_at).drop("_n"))
    return child.join(parents, ["parent_ix", "parent_iy"], "left_semi").select(
        "ix", "iy", "parent_ix", "parent_iy", "nb_points")


def local_moran(cells: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Add the standard score ``z`` of ``value``, its mean ``lag`` over touching cells, and their product ``local_i``.

    ``cells`` is a stored table of occupied cells, whose size is bounded by the area; at most eight
    others touch a cell by a side or corner. ``cluster`` joins H or L for ``z`` and ``lag``: HL is a
    high cell among low ones. Cells without neighbours have no ``lag``, and where all values of a
    group are equal there are no scores.
    """
    group = Window.partitionBy(*by)
    # The spread of equal values can be off zero by rounding, so it is only taken if they differ.
    spread = F.when(F.min(value).over(group) < F.max(value).over(group), F.stddev_pop(value).over(group))
    scored = cells.withColumn("z", (F.col(value) - F.avg(value).over(group)) / spread)
    near = F.sequence(F.lit(-1), F.lit(1))
    around = (scored.select(*by, F.col("ix").alias("_x"), F.col("iy").alias("_y"), F.col("z").alias("_z"))
              .withColumn("_dx", F.explode(near)).withColumn("_dy", F.explode(near)).where("_dx <> 0 or _dy <> 0")
              .groupBy(*by, (F.col("_x") + F.col("_dx")).alias("ix"), (F.col("_y") + F.col("_dy")).alias("iy"))
              .agg(F.count(F.lit(1)).cast("int").alias("n_neighbors"), F.avg("_z").alias("lag")))

    def sign(score):
        return F.when(F.col(score) >= 0, "H").when(F.col(score) < 0, "L")

    return (scored.join(around, [*by, "ix", "iy"], "left").withColumn("n_neighbors", F.coalesce("n_neighbors", F.lit(0)))
            .withColumn("local_i", F.col("z") * F.col("lag")).withColumn("cluster", F.concat(sign("z"), sign("lag"))))


def smoothed(points: DataFrame, frame: DataFrame, size: float, reach: float, by: Sequence[str] = ()) -> DataFrame:
    """Price per m² and offer density at the centre of every square that has an offer within ``reach``.

    An offer at distance d counts with the weight (1 - d²/reach²)². Every offer goes to the squares it
    reaches, a number that ``size`` and ``reach`` bound, and sums are formed before the shuffle, so a
    place with many offers costs one row per task.
    """
    nx, ny = _counts(size)
    rows = points.select(*by, "x", "y", "price", "surface_grnd").crossJoin(F.broadcast(frame.select("x0", "y0", nx.alias("_nx"), ny.alias("_ny"))))

    def reached(value, count):
        """Numbers of the squares whose centres are at most ``reach`` away along one axis."""
        first = F.greatest(F.ceil((value - reach) / size - 0.5), F.lit(0))
        last = F.least(F.floor((value + reach) / size - 0.5), count - 1)
        return F.when(first <= last, F.sequence(first, last))

    rows = (rows.withColumn("ix", F.explode(reached(F.col("x") - F.col("x0"), F.col("_nx"))))
            .withColumn("iy", F.explode(reached(F.col("y") - F.col("y0"), F.col("_ny")))))
    dx = F.col("x") - F.col("x0") - (F.col("ix") + 0.5) * size
    dy = F.col("y") - F.col("y0") - (F.col("iy") + 0.5) * size
    near = rows.withColumn("_d2", dx * dx + dy * dy).where(F.col("_d2") < float(reach) ** 2)
    weight = F.pow(1 - F.col("_d2") / float(reach) ** 2, 2)
    return (near.withColumn("_w", weight).groupBy(*by, "ix", "iy")
            .agg(F.count(F.lit(1)).alias("n_offers"), F.try_divide(F.sum(F.col("_w") * F.col("price")), F.sum(F.col("_w") * F.col("surface_grnd"))).alias("price_m2"),
                 (F.sum("_w") / (math.pi * reach ** 2 / 3) * 1e6).alias("offers_km2")))


def zone_overlaps(zones: DataFrame, frame: DataFrame, size: float, least: float = 1.0) -> DataFrame:
    """Zones and squares with more than ``least`` m² in common: ``zone_id, ix, iy, overlap_m2`` and both shares."""
    nx, ny = _counts(size)
    rows = zones.select("zone_id", "polygons", "area_m2", "xmin", "ymin", "xmax", "ymax").crossJoin(
        F.broadcast(frame.select("x0", "y0", nx.alias("_nx"), ny.alias("_ny"))))

    def met(low, high, count):
        first, last = F.greatest(F.floor(low / size), F.lit(0)), F.least(F.floor(high / size), count - 1)
        return F.when(first <= last, F.sequence(first, last))

    rows = (rows.withColumn("ix", F.explode(met(F.col("xmin") - F.col("x0"), F.col("xmax") - F.col("x0"), F.col("_nx"))))
            .withColumn("iy", F.explode(met(F.col("ymin") - F.col("y0"), F.col("ymax") - F.col("y0"), F.col("_ny")))))
    left, low = F.col("x0") + F.col("ix") * float(size), F.col("y0") + F.col("iy") * float(size)
    common = geo.area_in_box(F.col("polygons"), left, low, left + float(size), low + float(size))
    return (rows.withColumn("overlap_m2", common).where(F.col("overlap_m2") > least)
            .select("zone_id", "ix", "iy", "overlap_m2", (F.col("overlap_m2") / F.col("area_m2")).alias("share_of_zone"),
                    (F.col("overlap_m2") / float(size) ** 2).alias("share_of_cell")))
