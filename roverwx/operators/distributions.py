"""Distribution statistics over grouped values: quantiles, box plots, histograms,
kernel densities and wind roses.

Input is a long table with group columns ``keys`` and one numeric value
column.  Rows are reduced before they are shuffled: histograms, wind roses and
box plots need each group's range or quartiles first, then count their few
cells in place; quantiles count slices of the value range and look only into
the slices that hold a wanted rank.  No task ever holds a group's values.

Definitions (missing values are ignored everywhere):

* quantiles interpolate linearly at position ``p * (n - 1)`` of the sorted values;
* box fences are ``q1 - 1.5 IQR`` and ``q3 + 1.5 IQR``; a whisker is the most
  extreme value on or inside its fence, clamped so it never ends inside the box;
  outliers lie strictly beyond the whiskers;
* histogram bins are equal-width from min to max, closed on the left, the last
  also closed on the right; a constant column spans ``value +- 0.5``;
* the density is a Gaussian kernel sum with Scott's bandwidth
  ``h = stddev_samp * n ** (-1/5)``; groups with fewer than two values or no
  spread have no curve;
* wind-rose sectors are 22.5 degrees wide with sector 0 centred on north, and
  speed classes have lower edges spaced evenly from min to max.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _small(df: DataFrame, bounded_groups: bool) -> DataFrame:
    """A table of one row per group, broadcast if the caller vouches that the groups are few."""
    return F.broadcast(df) if bounded_groups else df


def one_group_key(df: DataFrame) -> Column:
    """A zero for every row, as the key of a single group.

    A literal key (or arithmetic that yields zero) is folded by the optimizer,
    which turns joins against the group's one-row statistics into nested-loop
    joins; the bitwise AND of a column's hash with zero is not folded, so they
    stay broadcast hash joins on the key.
    """
    return F.hash(F.col(df.columns[0])).bitwiseAND(F.lit(0))


#: Cells of a density per bandwidth, and terms kept of each cell's series.  Kernels reach 39 bandwidths before they
#: are zero in double precision; up to there the series leaves out less than 1e-11 of each kernel's value.
CELLS, TERMS = 32, 12
#: Slices of the value range per doubling of the value.
SLICES = 512


def quantiles(df: DataFrame, keys: list[str], value: str,
              probs: tuple[float, ...] = (0.25, 0.5, 0.75),
              names: tuple[str, ...] = ("q1", "median", "q3"), bounded_groups: bool = False) -> DataFrame:
    """Exact quantiles per group: ``(keys, n, *names)``; groups without values have no row.

    The first pass counts rows per slice of the value range, fine relative to
    the value itself, so outliers do not coarsen it.  The second counts values
    inside the slices where the wanted ranks fall.
    """
    v = F.col(value)
    part = F.coalesce(F.signum(v) * F.floor((F.log2(F.abs(v)) + 1100) * SLICES), F.lit(0.0))
    rows = df.where(v.isNotNull()).select(*keys, v.alias("_v"), part.cast("int").alias("_slice"))
    group = Window.partitionBy(*keys)
    earlier = lambda w, c: F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = rows.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_c")).select(
        *keys, "_slice", "_c", F.sum("_c").over(group).alias("_n"), earlier(group.orderBy("_slice"), "_c").alias("_before"))
    ranks = [F.lit(p) * (F.col("_n") - 1) for p in probs]
    wanted = reduce(lambda a, b: a | b, [(F.col("_before") <= F.ceil(r)) & (F.col("_before") + F.col("_c") > F.floor(r)) for r in ranks])
    near = rows.join(_small(slices.where(wanted).drop("_c"), bounded_groups), [*keys, "_slice"]).groupBy(
        *keys, "_slice", "_before", "_n", "_v").agg(F.count(F.lit(1)).alias("_c"))
    near = near.withColumn("_at", F.col("_before") + earlier(Window.partitionBy(*keys, "_slice").orderBy("_v"), "_c"))

    def value_at(rank):
        return F.max(F.when((F.col("_at") <= rank) & (F.col("_at") + F.col("_c") > rank), F.col("_v")))

    found = near.groupBy(*keys).agg(F.max("_n").alias("_n"), *[
        value_at(side(r)).alias(f"_{i}{end}") for i, r in enumerate(ranks) for end, side in (("lo", F.floor), ("hi", F.ceil))])
    return found.select(*keys, F.col("_n").alias("n"), *[
        (F.col(f"_{i}lo") + (F.col(f"_{i}hi") - F.col(f"_{i}lo")) * (ranks[i] - F.floor(ranks[i]))).alias(name) for i, name in enumerate(names)])


def overall_quantiles(df: DataFrame, value: str, probs: tuple[float, ...] = (0.25, 0.5, 0.75),
                      names: tuple[str, ...] = ("q1", "median", "q3")) -> DataFrame:
    """Exact quantiles of all values as one row, with ``n = 0`` and nulls if there are none."""
    found = single_group(quantiles)(df, value, probs, names, bounded_groups=True)
    return found.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *[F.max(name).alias(name) for name in names])


def box_stats(df: DataFrame, keys: list[str], value: str, whisker: float = 1.5,
              bounded_groups: bool = False) -> DataFrame:
    """``(keys, n, q1, median, q3, whisker_lo, whisker_hi, n_outliers)``.

    A value lies beyond its clamped whisker exactly when it lies beyond the
    fence, so whiskers and outlier counts come from one pass over the values
    joined to the group quartiles.
    """
    iqr = F.col("q3") - F.col("q1")
    fences = quantiles(df, keys, value, bounded_groups=bounded_groups).select(
        *keys, "n", "q1", "median", "q3", (F.col("q1") - whisker * iqr).alias("_lo"), (F.col("q3") + whisker * iqr).alias("_hi"))
    v = F.col(value)
    joined = df.where(v.isNotNull()).select(*keys, value).join(_small(fences, bounded_groups), keys)
    box = joined.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("_wlo"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("_whi"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"))
    return box.select(*keys, "n", "q1", "median", "q3",
                      F.least(F.col("_wlo"), F.col("q1")).alias("whisker_lo"),
                      F.greatest(F.col("_whi"), F.col("q3")).alias("whisker_hi"),
                      "n_outliers")


def box_outliers(df: DataFrame, keys: list[str], value: str, box: DataFrame,
                 bounded_groups: bool = False) -> DataFrame:
    """Rows of ``df`` whose value lies strictly beyond their group's whiskers."""
    w = box.select(*keys, "whisker_lo", "whisker_hi")
    v = F.col(value)
    return (df.where(v.isNotNull())
              .join(_small(w, bounded_groups), keys)
              .where((v < F.col("whisker_lo")) | (v > F.col("whisker_hi")))
              .drop("whisker_lo", "whisker_hi"))


def _bin_index(v: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin of ``v`` among edges ``lo + i * width``; the maximum falls in the last bin."""
    guess = F.floor((v - lo) / width).cast("int")
    down = F.when(v < lo + guess * width, guess - 1).otherwise(guess)
    fixed = F.when(v >= lo + (down + 1) * width, down + 1).otherwise(down)
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))


def histogram(df: DataFrame, keys: list[str], value: str, bins: int = 100,
              bounded_groups: bool = False) -> DataFrame:
    """``(keys, bin, lo, hi, n)`` with every bin of every non-empty group."""
    values = df.where(F.col(value).isNotNull()).select(*keys, value)
    rng = values.groupBy(*keys).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    same = F.col("_min") == F.col("_max")
    lo = F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi = F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max"))
    edges = _small(rng.select(*keys, lo.alias("_lo"), ((hi - lo) / bins).alias("_width")), bounded_groups)
    counts = (values.join(edges, keys)
                    .withColumn("bin", _bin_index(F.col(value), F.col("_lo"), F.col("_width"), bins))
                    .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = edges.select(*keys, "_lo", "_width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, keys + ["bin"], "left")
    return out.select(*keys, F.col("bin").cast("int").alias("bin"),
                      (F.col("_lo") + F.col("bin") * F.col("_width")).alias("lo"),
                      (F.col("_lo") + (F.col("bin") + 1) * F.col("_width")).alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def _density_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    v = F.col(value)
    st = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("_n"), F.stddev_samp(v).alias("_sd"),
        F.min(v).alias("_min"), F.max(v).alias("_max"))
    st = st.where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    return st.withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))


def kde(df: DataFrame, keys: list[str], value: str, points: int = 100, cut: float = 2.0,
        grid_from: str = "extended", bounded_groups: bool = False) -> DataFrame:
    """Gaussian kernel density on an even grid: ``(keys, i, x, density, _n, _min, _max)``.

    ``grid_from='extended'`` spans ``[min - cut*h, max + cut*h]``; ``'range'``
    spans ``[min, max]``.

    This is a fast Gauss transform.  With ``d`` the distance of a value from the
    centre of its cell and ``s`` that of a grid point, both in bandwidths, the
    kernel is ``exp(-s^2/2) * sum_k s^k * exp(-d^2/2) * d^k / k!``.  Each row adds
    to the few sums over ``d`` of its cell, and the curve comes from the cells.
    """
    st = _density_stats(df, keys, value)
    if grid_from == "extended":
        start = F.col("_min") - cut * F.col("_h")
        stop = F.col("_max") + cut * F.col("_h")
    else:
        start, stop = F.col("_min"), F.col("_max")
    st = st.select("*", start.alias("_start"), ((stop - start) / (points - 1)).alias("_step")).drop("_sd")
    shape = [c for c in st.columns if c not in keys]

    def distance(x):
        return (x - F.col("_min")) / F.col("_h")

    near = df.where(F.col(value).isNotNull()).select(*keys, value).join(_small(st, bounded_groups), keys).select(
        *keys, *shape, distance(F.col(value)).alias("_at")).withColumn("_cell", F.round(F.col("_at") * CELLS))
    near = near.withColumn("_d", F.col("_at") - F.col("_cell") / CELLS).withColumn("_m", F.exp(-0.5 * F.col("_d") * F.col("_d")))
    moments = [F.sum(reduce(lambda m, _: m * F.col("_d"), range(k), F.col("_m"))) / math.factorial(k) for k in range(TERMS)]
    cells = near.groupBy(*keys, *shape, "_cell").agg(*[m.alias(f"_m{k}") for k, m in enumerate(moments)])

    x = F.col("_start") + F.col("i") * F.col("_step")
    on_grid = cells.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn("_s", distance(x) - F.col("_cell") / CELLS)
    series = reduce(lambda total, k: total * F.col("_s") + F.col(f"_m{k}"), reversed(range(TERMS)), F.lit(0.0))
    curve = on_grid.groupBy(*keys, *shape, "i").agg(F.sum(F.exp(-0.5 * F.col("_s") * F.col("_s")) * series).alias("_sum"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return curve.select(*keys, "i", x.alias("x"), (F.col("_sum") / norm).alias("density"), "_n", "_min", "_max")


def wind_rose(df: DataFrame, keys: list[str], speed: str, direction: str, sectors: int = 16,
              classes: int = 6, bounded_groups: bool = False) -> DataFrame:
    """``(keys, sector, speed_class, speed_lo, speed_hi, n, pct)``; every cell of every group.

    Sector ``floor((direction + w/2) / w) mod sectors`` with ``w = 360 / sectors``;
    speed edges ``e_k = min + k * (max - min) / (classes - 1)``, class = largest
    ``k`` with ``speed >= e_k``, so the last class holds only the maximum.
    Percentages are of the group's readings and sum to 100.
    """
    s, d = F.col(speed), F.col(direction)
    used = df.where(s.isNotNull() & d.isNotNull())
    width = 360.0 / sectors
    rng = used.groupBy(*keys).agg(F.min(speed).alias("_min"), F.max(speed).alias("_max"), F.count(F.lit(1)).alias("_total"))
    rng = _small(rng, bounded_groups)
    steps = classes - 1

    def edge(k):
        return F.col("_min") + F.lit(k) * (F.col("_max") - F.col("_min")) / steps

    speed_class = sum((F.when(s >= edge(k), 1).otherwise(0) for k in range(1, classes)), F.lit(0))
    sector = F.pmod(F.floor((d + width / 2) / width), F.lit(sectors)).cast("int")
    counts = (used.join(rng, keys)
                  .select(*keys, sector.alias("sector"), speed_class.alias("speed_class"))
                  .groupBy(*keys, "sector", "speed_class").agg(F.count(F.lit(1)).alias("n")))
    grid = rng.select(*keys, "_min", "_max", "_total",
                      F.explode(F.sequence(F.lit(0), F.lit(sectors - 1))).alias("sector"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit(classes - 1))).alias("speed_class"))
    out = grid.join(counts, keys + ["sector", "speed_class"], "left")
    k = F.col("speed_class")
    lo = F.col("_min") + k * (F.col("_max") - F.col("_min")) / steps
    hi = F.when(k < steps, F.col("_min") + (k + 1) * (F.col("_max") - F.col("_min")) / steps)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(*keys, F.col("sector").cast("int").alias("sector"),
                      k.cast("int").alias("speed_class"), lo.alias("speed_lo"), hi.alias("speed_hi"),
                      n.alias("n"), (F.lit(100.0) * n / F.col("_total")).alias("pct"))


def single_group(fn):
    """Runs a grouped statistic over the whole input as one group.

    A constant key stands in for the group, so joins against per-group
    statistics stay equi-joins on a one-row side.
    """
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        out = fn(df.withColumn("_all", one_group_key(df)), ["_all"], *args, **kwargs)
        return out.drop("_all")
    return run
