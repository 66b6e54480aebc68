"""Distribution summaries and multivariate statistics as distributed jobs.

These return the numbers behind charts (histograms, box plots, violins)
and the moments behind correlation and Mahalanobis scoring. Each one makes
a fixed number of passes over its input; per-group tables (bounds,
quartiles, moments) have one row per group and are broadcast back.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.operators.quantiles import _with_group, exact_quantiles
from meterwise.sources.sinks import checkpointed


def _bin_counts(mapping: Mapping[str, int], group: str) -> Column:
    out = None
    for name, b in mapping.items():
        cond = F.col(group) == F.lit(name)
        out = F.when(cond, F.lit(int(b))) if out is None else out.when(cond, F.lit(int(b)))
    return out


def equal_width_histogram(
    long: DataFrame,
    bins: Mapping[str, int] | int,
    group: str | None = None,
    value: str = "value",
    weight: str | None = None,
) -> DataFrame:
    """Equal-width bins from each group's min to max, with zero-count bins kept.

    Bins are closed on the left and the last bin also holds the maximum; a
    constant group spans its value +- 0.5. ``bins`` is one count for all
    groups or a mapping from group value to count. With ``weight``, a row
    counts as that many. Returns (group, ``bin``, ``bin_low``, ``bin_high``,
    ``count``).
    """
    base, keys = _with_group(long.where(F.col(value).isNotNull()), [group] if group else [])
    b = F.lit(int(bins)) if isinstance(bins, int) else _bin_counts(bins, keys[0])
    bounds = base.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    bounds = bounds.select(
        *keys,
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
        b.alias("_b"),
    ).where(F.col("_b").isNotNull())
    bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_b"))
    idx = F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")), F.col("_b") - 1).cast("int")
    count = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = base.join(F.broadcast(bounds), keys).groupBy(*keys, idx.alias("bin")).agg(count.alias("count"))
    grid = bounds.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *([group] if group else []),
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_low"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out


def fixed_histogram(
    df: DataFrame, value: str, lo: float, hi: float, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Counts in ``bins`` equal bins on [lo, hi] per group; values outside are dropped.

    Every group present in ``df`` gets all bins, empty ones with count 0.
    """
    w = (hi - lo) / bins
    x = F.col(value)
    inside = df.where(x.isNotNull() & (x >= lo) & (x <= hi))
    idx = F.least(F.floor((x - F.lit(float(lo))) / F.lit(w)), F.lit(bins - 1)).cast("int")
    counts = inside.groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    groups = df.select(*by).distinct() if by else df.sparkSession.range(1).select()
    grid = groups.select(*by, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.lit(float(lo)) + F.col("bin") * F.lit(w)).alias("bin_low"),
        (F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(w)).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def box_summary(df: DataFrame, value: str, by: Sequence[str] = (), buckets: int = 32) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per group.

    Quartiles interpolate at position q*(n-1); whiskers are the least and
    greatest values inside [q1 - 1.5 IQR, q3 + 1.5 IQR]; outliers count the
    values outside. Returns (by..., n, q1, median, q3, whisker_low,
    whisker_high, outliers).
    """
    by = list(by)
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by, buckets=buckets)
    keys = by or ["_k"]
    if not by:
        q = q.withColumn("_k", F.lit(0))
    stats = q.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("fraction") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("fraction") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("fraction") == 0.75, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    stats = stats.withColumn("_low", F.col("q1") - 1.5 * iqr).withColumn("_high", F.col("q3") + 1.5 * iqr)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    if not by:
        vals = vals.withColumn("_k", F.lit(0))
    v = F.col("_v")
    within = (v >= F.col("_low")) & (v <= F.col("_high"))
    fences = vals.join(F.broadcast(stats.select(*keys, "_low", "_high")), keys).groupBy(*keys).agg(
        F.min(F.when(within, v)).alias("whisker_low"),
        F.max(F.when(within, v)).alias("whisker_high"),
        F.sum(F.when(within, 0).otherwise(1)).cast("bigint").alias("outliers"),
    )
    out = stats.join(fences, keys)
    return out.select(*by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def kernel_density(df: DataFrame, value: str, by: Sequence[str] = (), points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced points.

    Bandwidth h = s * n^(-1/5) with s the sample standard deviation; the
    grid runs from min - 2h to max + 2h. Groups with fewer than two values
    or no spread give no rows. Each value is expanded to its contribution at
    every grid point and summed with map-side combining, so no group's
    values are ever held together. Returns (by..., point, y, density).
    """
    base, keys = _with_group(df.where(F.col(value).isNotNull()).select(*by, value), by)
    stats = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp(value).alias("_s"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("_h", h).withColumn("_a", F.col("_min") - 2 * F.col("_h")).withColumn(
        "_b", F.col("_max") + 2 * F.col("_h")
    )
    step = (F.col("_b") - F.col("_a")) / F.lit(points - 1)
    expanded = base.join(F.broadcast(stats.select(*keys, "_n", "_h", "_a", "_b")), keys).select(
        *keys, value, "_n", "_h", "_a", "_b", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    )
    expanded = expanded.withColumn("y", F.col("_a") + F.col("point") * step)
    z = (F.col("y") - F.col(value)) / F.col("_h")
    summed = expanded.groupBy(*keys, "point", "y", "_n", "_h").agg(F.sum(F.exp(-(z * z) / 2)).alias("_k"))
    density = F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return summed.select(*by, F.col("point").cast("int").alias("point"), "y", density.alias("density"))


def binned_density(df: DataFrame, value: str, by: Sequence[str] = (), points: int = 100, cells: int = 64) -> DataFrame:
    """The result of :func:`kernel_density` for many values: these are counted in cells first, then the counts smoothed.

    A cell is 1/``cells`` of the bandwidth wide and stands at the mean of its values, so a density is off by at most
    1 / (8 cells^2) of the highest that a kernel of all values would reach, 1 / (h sqrt(2 pi)). Only cells are expanded
    to grid points. Infinite values are left out.
    """
    base, keys = _with_group(df.select(*by, F.col(value).cast("double").alias("_v")).where(F.abs("_v") < math.inf), by)
    stats = base.groupBy(*keys).agg(F.count("*").alias("_n"), F.stddev_samp("_v").alias("_s"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = checkpointed(stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn("_h", h))
    cell = F.floor((F.col("_v") - F.col("_min")) * cells / F.col("_h"))
    counted = base.join(F.broadcast(stats), keys).groupBy(*keys, cell.alias("_cell"))  # a row per group
    counted = counted.agg(F.count("*").alias("_c"), F.avg("_v").alias("_v")).join(F.broadcast(stats), keys)
    low = F.col("_min") - 2 * F.col("_h")
    step = (F.col("_max") + 2 * F.col("_h") - low) / F.lit(points - 1)
    each = counted.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).withColumn("y", low + F.col("point") * step)
    z = (F.col("y") - F.col("_v")) / F.col("_h")
    summed = each.groupBy(*keys, "point", "y", "_n", "_h").agg(F.sum(F.col("_c") * F.exp(-(z * z) / 2)).alias("_k"))
    return summed.select(*by, "point", "y", (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def column_sums(name: str) -> Column:
    """Count, total, squares and range of a column's non-null values, as a struct of that name.

    This is what :func:`pair_moments` needs to know of a column that varies within the groups it is given.
    """
    x = F.col(name).cast("double")
    parts = {"n": F.count(x), "total": F.sum(x), "squares": F.sum(x * x), "least": F.min(x), "greatest": F.max(x)}
    return F.struct(*[v.alias(k) for k, v in parts.items()]).alias(name)


def pair_moments(groups: DataFrame, constant: Sequence[str], summed: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Sums over the rows in which two columns are both present, for every ordered pair of columns.

    Each row of ``groups`` stands for ``weight`` rows, over which the ``constant`` columns do not vary. The ``summed``
    ones do, and come as :func:`column_sums`; two different ones of these have no sums here. Constant columns are
    taken relative to their mean, so large values cancel nothing. Returns a, b, n, sa and saa (sums of a and its
    squares), sab (of products) and the least and greatest a. What leaves a task is a row for each pair.
    """
    # each row becomes one for each pair, so few small partitions would leave most cores without work
    groups = checkpointed(groups.repartition(groups.sparkSession.sparkContext.defaultParallelism))
    centres = groups.selectExpr(*[f"coalesce(avg(`{c}`), 0D) AS `{c}`" for c in constant]).first()
    sides = {}  # by column: rows that have it, its value (null if summed), sum, sum of squares, least and greatest value
    for c in constant:
        x, n = f"(`{c}` - {centres[c]!r}D)", f"if(`{c}` IS NULL, NULL, {weight or 1})"
        sides[c] = n, x, f"{n} * {x}", f"{n} * {x} * {x}", x, x
    for c in summed:
        sides[c] = f"nullif(`{c}`.n, 0)", "NULL", *(f"`{c}`.{part}" for part in ("total", "squares", "least", "greatest"))
    fields = ("n", "x", "total", "squares", "least", "greatest")
    structs = [", ".join(f"CAST({v} AS DOUBLE) AS {k}" for k, v in zip(fields, side, strict=True)) for side in sides.values()]
    all_sides = groups.selectExpr(f"array({', '.join(f'struct({i} AS a, {x})' for i, x in enumerate(structs))}) AS sides")
    present = all_sides.selectExpr("filter(sides, s -> s.n IS NOT NULL) AS sides")
    pairs = present.selectExpr("sides", "inline(sides)").selectExpr("*", "inline(transform(sides, s -> struct(s.a AS b, s.n AS bn, s.x AS bx, s.total AS bt)))")
    found = pairs.groupBy("a", "b").agg(
        F.expr("sum(if(x IS NULL, n, bn)) AS n"),
        F.expr("sum(if(x IS NULL, total, x * bn)) AS sa"),
        F.expr("sum(if(x IS NULL, squares, x * x * bn)) AS saa"),
        F.expr("sum(if(a = b, squares, coalesce(x * bt, bx * total))) AS sab"),
        F.expr("min(least) AS least"),
        F.expr("max(greatest) AS greatest"),
    )
    names = F.array(*map(F.lit, sides))
    return found.select(F.get(names, "a").alias("a"), F.get(names, "b").alias("b"), "n", "sa", "saa", "sab", "least", "greatest")


def correlations(moments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns``, from their :func:`pair_moments`.

    r is null when n < 2 or either column is constant on the pair's rows. Returns (col_a, col_b, n, r) with
    len(columns)^2 rows.
    """
    moments = checkpointed(moments)  # as many rows as pairs
    other = moments.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("sa").alias("sb"), F.col("saa").alias("sbb"), (F.col("least") == F.col("greatest")).alias("constant_b"))
    names = moments.sparkSession.createDataFrame([(a, b) for a in columns for b in columns], "a string, b string")
    both = names.join(F.broadcast(moments), ["a", "b"], "left").join(F.broadcast(other), ["a", "b"], "left")
    n = F.col("n")
    xx, yy, xy = (F.col(s) - F.col(p) * F.col(q) / n for s, p, q in (("saa", "sa", "sa"), ("sbb", "sb", "sb"), ("sab", "sa", "sb")))
    known = (n >= 2) & (F.col("least") < F.col("greatest")) & ~F.col("constant_b") & (xx > 0) & (yy > 0)
    r = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), xy / F.sqrt(xx * yy))))
    return both.select(F.col("a").alias("col_a"), F.col("b").alias("col_b"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n"), F.when(known, r).alias("r"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` over the rows where both are present, see :func:`correlations`."""
    return correlations(pair_moments(df.select(*columns), columns), columns)


def fit_mean_covariance(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Mean vector and sample covariance over rows complete in ``columns``.

    One aggregate pass; only the p + p^2 moments reach the driver.
    """
    cols = list(columns)
    complete = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_samp(a, cols[j]).alias(f"c_{i}_{j}"))
    row = complete.agg(*aggs).first()
    p = len(cols)
    n = int(row["n"])
    if n < 2:
        raise ValueError("at least two complete rows are needed to fit a covariance")
    mean = np.array([row[f"m_{i}"] for i in range(p)], dtype=float)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
    return mean, cov, n


def mahalanobis_sq(
    df: DataFrame, columns: Sequence[str], mean: np.ndarray, cov: np.ndarray, name: str = "mahalanobis_sq"
) -> DataFrame:
    """Add the squared Mahalanobis distance (x - m)' S^-1 (x - m) as a column.

    Scoring is a plain column expression, O(p^2) per row; a row with any
    null coordinate scores null. A singular covariance raises ValueError.
    """
    cov = np.asarray(cov, dtype=float)
    if np.linalg.matrix_rank(cov) < cov.shape[0]:
        raise ValueError("covariance matrix is singular")
    inv = np.linalg.inv(cov)
    d = [F.col(c).cast("double") - F.lit(float(mean[i])) for i, c in enumerate(columns)]
    terms = [d[i] * d[j] * F.lit(float(inv[i, j])) for i in range(len(d)) for j in range(len(d))]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return df.withColumn(name, total)
