"""Exact positions and quantiles without pulling a whole group into one task.

A window ``partitionBy(group).orderBy(value)`` sends every row of a group to one task, which
breaks when one municipality or one source holds a third of the rows. Here the rows are
range-partitioned on ``(group, value)`` instead, so a large group is spread over many
partitions; each partition numbers its rows locally and a small table of per-partition counts
turns local numbers into positions within the group. The ranged rows are written once and both
sides read them, so the counts always describe the partitions they offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inmuebla.session import write_through


def with_file_positions(df: DataFrame, pos_col: str = "pos", file_col: str = "file_path",
                        index_col: str = "row_index", n_files: int | None = None) -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row in the table's stored order.

    Stored order is file path, then row index within the file (Parquet's ``_metadata``
    columns). A table stored as one file (``n_files == 1``) needs nothing more. Otherwise
    only a per-file row count is aggregated; its running sum gives each file's offset, and
    that table (one row per file) is broadcast back, so the data itself is never shuffled or
    sorted.
    """
    if n_files == 1:
        return df.withColumn(pos_col, F.col(index_col) + F.lit(1))
    per_file = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        F.col(file_col).alias("_file"),
        F.coalesce(F.sum("_n").over(Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    joined = df.join(F.broadcast(offsets), df[file_col] == offsets["_file"], "inner")
    return joined.withColumn(pos_col, F.col("_offset") + F.col(index_col) + F.lit(1)).drop("_file", "_offset")


def with_positions(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                   pos_col: str = "pos", total_col: str | None = None,
                   num_partitions: int | None = None, few_groups: bool = True) -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row within its group, ordered by ``order_cols``.

    Rows tied on every group and order column get consecutive positions in no set order.
    ``total_col`` (optional) receives the group's row count. Null group keys form one group.
    The per-partition count table has at most (partitions + groups) rows; with ``few_groups``
    (groups drawn from a bounded dimension such as years, metrics or zones) it is broadcast,
    otherwise it is joined by a shuffle.
    """
    group_cols = list(group_cols)
    # A unique tie-breaker ends the range key, so rows sharing one (group, value) still spread
    # over several partitions; ties take consecutive positions in no set order anyway.
    keys = group_cols + list(order_cols) + ["_tie"]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once with their partition and row numbers, the rows and the per-partition counts
    # describe the same split, however Spark plans the two reads.
    ranged = write_through(df.withColumn("_tie", F.monotonically_increasing_id())
                           .repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                           .withColumn("_pid", F.spark_partition_id())
                           .withColumn("_mid", F.monotonically_increasing_id()), "positions")
    stats = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    stats = stats.withColumn(
        "_before",
        F.coalesce(F.sum("_cnt").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    if total_col:
        stats = stats.withColumn(total_col, F.sum("_cnt").over(by_group))
    stats = stats.withColumnRenamed("_pid", "_spid")
    for c in group_cols:
        stats = stats.withColumnRenamed(c, f"_s_{c}")
    cond = ranged["_pid"] == stats["_spid"]
    for c in group_cols:
        cond = cond & ranged[c].eqNullSafe(stats[f"_s_{c}"])
    out = ranged.join(F.broadcast(stats) if few_groups else stats, cond, "inner").withColumn(
        pos_col, F.col("_before") + (F.col("_mid") - F.col("_first")) + F.lit(1))
    drop = ["_pid", "_mid", "_spid", "_cnt", "_first", "_before", "_tie"] + [f"_s_{c}" for c in group_cols]
    return out.drop(*drop)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], index_col: str = "k", value_out: str = "q",
                    few_groups: bool = True) -> DataFrame:
    """Type-7 quantiles of ``value_col`` per group (linear interpolation between order statistics).

    At probability p the position is h = 1 + (n - 1)·p; the result is
    x[floor h] + (h - floor h)·(x[ceil h] - x[floor h]). Nulls are ignored. Returns one row per
    (group, k) with k the index into ``probs``.
    """
    group_cols = list(group_cols)
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    pos = with_positions(vals, ["_v"], group_cols, pos_col="_pos", total_col="_n", few_groups=few_groups)
    targets = F.array(*[
        F.struct(F.lit(i).alias("k"),
                 (F.lit(1.0) + (F.col("_n") - 1).cast("double") * F.lit(float(p))).alias("h"))
        for i, p in enumerate(probs)])
    hits = F.filter(targets, lambda t: (F.floor(t["h"]) == F.col("_pos")) | (F.ceil(t["h"]) == F.col("_pos")))
    exploded = pos.select(*group_cols, "_v", "_pos", F.explode(hits).alias("_t"))
    agg = exploded.groupBy(*group_cols, F.col("_t.k").alias(index_col)).agg(
        F.max(F.when(F.floor("_t.h") == F.col("_pos"), F.col("_v"))).alias("_lo"),
        F.max(F.when(F.ceil("_t.h") == F.col("_pos"), F.col("_v"))).alias("_hi"),
        F.max("_t.h").alias("_h"))
    frac = F.col("_h") - F.floor("_h")
    return agg.select(*group_cols, index_col,
                      (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias(value_out))


def quantile_columns(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     named_probs: dict[str, float], few_groups: bool = True) -> DataFrame:
    """Exact quantiles as one column per name, one row per group having values."""
    names = list(named_probs)
    long = exact_quantiles(df, group_cols, value_col, [named_probs[n] for n in names], few_groups=few_groups)
    return long.groupBy(*group_cols).agg(*[
        F.max(F.when(F.col("k") == i, F.col("q"))).alias(name) for i, name in enumerate(names)])


# Levels of the summary quantiles: quartiles and first and ninth deciles.
SUMMARY_LEVELS = {"q1": 0.25, "median": 0.5, "q3": 0.75, "d1": 0.1, "d9": 0.9}


def summarize(df: DataFrame, value_col: str, group_cols: Sequence[str] = (), few_groups: bool = True) -> DataFrame:
    """Twelve statistics of ``value_col`` per group: n, mean, sample sd and variance, max, min,
    quartiles, first and ninth deciles, and the two ranges between them (exact quantiles).

    Nulls are ignored; sd and var are null for a single value.
    """
    group_cols = list(group_cols)
    v = df.select(*group_cols, F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull())
    moments = v.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"),
        F.var_samp("v").alias("var"), F.max("v").alias("max"), F.min("v").alias("min"))
    q = quantile_columns(v, group_cols, "v", SUMMARY_LEVELS, few_groups=few_groups)
    out = moments.join(q, group_cols, "left") if group_cols else moments.crossJoin(q)
    return out.select(*group_cols, "n", "mean", "sd", "var", "max", "min", "q1", "median", "q3", "d1", "d9",
                      (F.col("q3") - F.col("q1")).alias("iqr"), (F.col("d9") - F.col("d1")).alias("idr"))
