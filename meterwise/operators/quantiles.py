"""Exact order statistics and quantiles without gathering a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window ordered within a group sorts all of a
group's rows in one task; with four meter types that is a quarter of the
data per task. Instead:

1. Count each distinct (group, value) once; map-side combining collapses
   hot values such as the many zero readings.
2. Where a group has more distinct values than one task should sort, cut it
   into ranges at approximate quantiles (a sketch of bounded size per group),
   total the counts per range, and keep only the ranges that hold a wanted
   rank. Repeat until every range left is small enough.
3. Sort each range left to find the value at the rank exactly.

The approximate cut points only spread the work; the answer is exact
whatever they are. Group columns must be of low cardinality (types,
cohorts, features): per-group tables of a few hundred rows are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.sources.sinks import checkpointed

_ALL = "_all_rows"
#: Distinct values that one task sorts at most.
SORTED_VALUES = 1_000_000


def _with_group(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Distinct non-null (group, value) pairs with their row counts ``_cnt``, or sums of ``weight``."""
    count = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(count.alias("_cnt"))


def narrow_to_ranks(
    counts: DataFrame, value: str, ranks: DataFrame, by: Sequence[str], buckets: int = 32, most: int = SORTED_VALUES
) -> tuple[DataFrame, DataFrame]:
    """Cut groups into ranges of at most ``most`` distinct values and keep those that hold a wanted rank.

    Returns the counts with their ``_range``, and the ranks with the range they fall in and ``_place``, the rank
    counted from that range's start. Each round divides the ranges by about ``buckets``.
    """
    if buckets < 2 or most < 1:
        raise ValueError("buckets must be at least 2 and most at least 1")
    keys = [*by, "_range"]
    counts = counts.withColumn("_range", F.lit(0).cast("long"))
    ranks = ranks.select(*by, "_rank", F.lit(0).cast("long").alias("_range"), F.col("_rank").alias("_place"))
    cuts = [i / buckets for i in range(1, buckets)]
    outer = F.expr(f"_range div {buckets}")
    before = Window.partitionBy(*by, outer).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    while (counts.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0) > most:
        bounds = counts.groupBy(*keys).agg(F.percentile_approx(value, cuts).alias("_cuts"))
        inner = F.size(F.filter("_cuts", lambda c: c < F.col(value)))
        counts = counts.join(F.broadcast(bounds), keys).withColumn("_range", F.col("_range") * buckets + inner).drop("_cuts")
        starts = counts.groupBy(*keys).agg(F.sum("_cnt").alias("_total"))
        starts = starts.select(
            *keys, outer.alias("_outer"), "_total", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")
        )
        place = F.col("_place") - F.col("_start")
        ranks = ranks.withColumnRenamed("_range", "_outer").join(F.broadcast(starts), [*by, "_outer"])
        ranks = checkpointed(ranks.where((place >= 0) & (place < F.col("_total"))).select(*keys, "_rank", place.alias("_place")))
        counts = checkpointed(counts.join(F.broadcast(ranks.select(*keys).distinct()), keys, "left_semi"))
    return counts, ranks


def values_at_ranks(
    counts: DataFrame,
    value: str,
    ranks: DataFrame,
    by: Sequence[str],
    buckets: int = 32,
    most: int = SORTED_VALUES,
) -> DataFrame:
    """The value at each wanted 0-based rank of each group.

    ``counts`` has unique (by..., value) rows with a ``_cnt`` column, as from
    :func:`value_counts`; ``ranks`` has (by..., ``_rank``) rows. Returns
    (by..., ``_rank``, value). A rank outside its group gives no row.
    """
    counts, ranks = narrow_to_ranks(counts, value, ranks, by, buckets, most)
    keys = [*by, "_range"]
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = counts.withColumn("_end", F.sum("_cnt").over(running))
    found = ends.join(F.broadcast(ranks), keys)
    here = (F.col("_place") < F.col("_end")) & (F.col("_place") >= F.col("_end") - F.col("_cnt"))
    return found.where(here).select(*by, "_rank", value)


def _fraction_array(fractions: Sequence[float] | Mapping[str, Sequence[float]], keys: Sequence[str]):
    if not isinstance(fractions, Mapping):
        return F.array(*[F.lit(float(q)) for q in fractions])
    if len(keys) != 1:
        raise ValueError("per-group fractions need exactly one group column")
    out = None
    for group, qs in fractions.items():
        arr = F.array(*[F.lit(float(q)) for q in qs])
        cond = F.col(keys[0]) == F.lit(group)
        out = F.when(cond, arr) if out is None else out.when(cond, arr)
    return out


def exact_quantiles(
    df: DataFrame,
    value: str,
    fractions: Sequence[float] | Mapping[str, Sequence[float]],
    by: Sequence[str] = (),
    buckets: int = 32,
    weight: str | None = None,
    most: int = SORTED_VALUES,
) -> DataFrame:
    """Quantiles by linear interpolation at 0-based position ``q * (n - 1)``.

    ``fractions`` is one list for every group, or a mapping from the value of
    the single group column to that group's list. Returns (by...,
    ``fraction``, ``value``, ``n``) with one row per group and fraction; ``n``
    counts the group's non-null values. Groups with no values give no rows.
    With ``weight``, a row counts as that many.
    """
    base, keys = _with_group(df.select(*by, value, *([weight] if weight else [])), by)
    counts = checkpointed(value_counts(base, value, keys, weight))
    sizes = counts.groupBy(*keys).agg(F.sum("_cnt").alias("n"))
    targets = sizes.select(*keys, "n", F.explode(_fraction_array(fractions, keys)).alias("fraction")).withColumn(
        "_pos", F.col("fraction") * (F.col("n") - 1)
    )
    # a fraction such as 0.7 may miss a whole position by the rounding of doubles
    whole = F.round("_pos")
    targets = targets.withColumn("_pos", F.when(F.abs(F.col("_pos") - whole) <= 4e-16 * F.col("n"), whole).otherwise(F.col("_pos")))
    targets = targets.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    ranks = (
        targets.select(*keys, F.col("_lo").alias("_rank"))
        .unionByName(targets.select(*keys, F.col("_hi").alias("_rank")))
        .distinct()
    )
    found = values_at_ranks(counts, value, ranks, keys, buckets, most)
    lo = found.select(*keys, F.col("_rank").alias("_lo"), F.col(value).cast("double").alias("_vlo"))
    hi = found.select(*keys, F.col("_rank").alias("_hi"), F.col(value).cast("double").alias("_vhi"))
    out = targets.join(lo, [*keys, "_lo"]).join(hi, [*keys, "_hi"])
    interp = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - F.col("_lo"))
    return out.select(*by, "fraction", interp.alias("value"), F.col("n").cast("bigint").alias("n"))


def order_statistic(df: DataFrame, value: str, rank: DataFrame) -> DataFrame:
    """The value at a 0-based rank of all non-null values, with no interpolation.

    ``rank`` is a one-row DataFrame with column ``_rank``. Works for any
    orderable type, such as timestamps.
    """
    base, keys = _with_group(df.select(value), ())
    counts = checkpointed(value_counts(base, value, keys))
    ranks = rank.select(F.lit(0).alias(_ALL), F.col("_rank").cast("bigint").alias("_rank"))
    return values_at_ranks(counts, value, ranks, keys).select(value)


def bin_fractions(bins: int) -> list[float]:
    """Fractions j/bins for j = 0..bins."""
    return [j / bins for j in range(bins + 1)]


def quantile_edges(
    df: DataFrame,
    value: str,
    bins: int | Mapping[str, int],
    by: Sequence[str] = (),
    merge_equal: bool = True,
    buckets: int = 32,
    weight: str | None = None,
) -> DataFrame:
    """Bin edges at fractions j/bins, j = 0..bins, with equal edges merged.

    ``bins`` may map each value of the single group column to its own count.
    Returns (by..., ``edge_index``, ``edge``) with edges ascending.
    """
    if isinstance(bins, Mapping):
        fractions = {g: bin_fractions(b) for g, b in bins.items()}
    else:
        fractions = bin_fractions(bins)
    q = exact_quantiles(df, value, fractions, by, buckets, weight)
    if merge_equal:
        q = q.groupBy(*by, "value").agg(F.min("fraction").alias("fraction"))
    w = Window.partitionBy(*by).orderBy("value") if by else Window.orderBy("value")
    return q.select(*by, (F.row_number().over(w) - 1).cast("int").alias("edge_index"), F.col("value").alias("edge"))


def approx_quantiles(
    df: DataFrame,
    value: str,
    fractions: Sequence[float] | Mapping[str, Sequence[float]],
    by: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles from a bounded-size sketch per group.

    With ``accuracy`` A the rank error is at most n / A, and every result is
    one of the group's values. One partially aggregated pass; nothing is
    sorted. Per-group fraction lists share one sketch per group, taken at
    the union of all fractions. Returns (by..., ``fraction``, ``value``).
    """
    if isinstance(fractions, Mapping):
        wanted = sorted({float(q) for qs in fractions.values() for q in qs})
    else:
        wanted = [float(q) for q in fractions]
    sketch = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(value, wanted, accuracy).alias("_q")
    )
    out = sketch.select(*by, F.posexplode("_q").alias("_i", "value")).select(
        *by,
        F.element_at(F.array(*[F.lit(q) for q in wanted]), F.col("_i") + 1).alias("fraction"),
        F.col("value").cast("double").alias("value"),
    )
    if isinstance(fractions, Mapping):
        out = out.where(F.array_contains(_fraction_array(fractions, list(by)), F.col("fraction")))
    return out
