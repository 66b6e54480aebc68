"""Data-quality operators: faulty-meter tags, validation, deduplication, profiles.

All of these are single projections or one partially aggregated group-by,
so hot keys (one building holding a large share of readings) are combined
map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.config import METER_LABELS, PROBLEM_METERS
from meterwise.functions.time import is_on_hour, parse_timestamp


def problem_predicate(
    rules: Sequence[tuple[str, Sequence[int]]] = PROBLEM_METERS,
    building: str = "building_id",
    meter: str = "meter",
) -> Column:
    """True for rows of a known faulty (meter, building) pair; never null."""
    cond = F.lit(False)
    for label, ids in rules:
        cond = cond | ((F.col(meter) == F.lit(label)) & F.col(building).isin(list(ids)))
    return F.coalesce(cond, F.lit(False))


def tag_problems(df: DataFrame, rules: Sequence[tuple[str, Sequence[int]]] = PROBLEM_METERS) -> DataFrame:
    """Add ``problem_tag``: 1 on rows of known faulty meters, 0 on every other row."""
    return df.withColumn("problem_tag", problem_predicate(rules).cast("int"))


def problem_share(df: DataFrame, flag: str = "problem_tag") -> DataFrame:
    """Total rows, tagged rows, and the tagged percentage rounded half-even to 2 places."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(F.sum(flag), F.lit(0)).cast("bigint").alias("tagged_rows"),
    )
    pct = F.bround(F.try_divide(F.col("tagged_rows") * F.lit(100.0), F.col("total_rows")), 2)
    return agg.select("total_rows", "tagged_rows", pct.alias("problem_pct"))


def validation_reason(raw: DataFrame, known_building: Column, labels: Sequence[str] = METER_LABELS) -> Column:
    """The first failing check of a raw reading, or null when it passes every check."""
    parsed = parse_timestamp("timestamp")
    meter = F.col("meter")
    return (
        F.when(parsed.isNull(), F.lit("bad_timestamp"))
        .when(meter.isNull() | ~meter.between(0, len(labels) - 1), F.lit("bad_meter"))
        .when(~known_building, F.lit("unknown_building"))
        .when(~is_on_hour(parsed), F.lit("off_hour"))
        .when(F.col("meter_reading").isNull() | F.isnan("meter_reading"), F.lit("missing_reading"))
    )


def check_readings(raw: DataFrame, buildings: DataFrame) -> DataFrame:
    """Every raw reading with ``reason``: its first failing check, null when it passes.

    Known buildings are marked by a left join against the distinct building
    ids.
    """
    from meterwise.operators.joins import join_by_building

    ids = buildings.select("building_id").distinct().withColumn("_known", F.lit(True))
    joined = join_by_building(raw, ids)
    reason = validation_reason(joined, F.coalesce(F.col("_known"), F.lit(False)))
    return joined.select(*raw.columns, reason.alias("reason"))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("building_id", "meter", "timestamp"),
    order: Sequence[str] = ("received_at", "meter_reading"),
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, nulls lowest.

    Written as ``max(struct(order..., rest...))`` per key, an aggregate that
    Spark combines map-side, so repeats and re-deliveries collapse before
    the shuffle and no key's rows are ever sorted together.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)]).select(
        *df.columns
    )


def null_profile(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Percentage of null values per column (and per group), as a long table."""
    aggs = [
        (F.lit(100.0) * F.count_if(F.col(c).isNull()) / F.count(F.lit(1))).alias(c) for c in columns
    ]
    wide = df.groupBy(*by).agg(*aggs)
    return wide.unpivot(list(by), list(columns), "column_name", "null_pct")


NARROW_REPORT_SCHEMA = (
    "table_name string, column_name string, stored_type string, "
    "min_value double, max_value double, narrow_type string"
)


def narrow_type_report(df: DataFrame, table_name: str) -> DataFrame:
    """Per numeric column: stored type, range, and the narrowest type that holds it.

    Integers take the first of TINYINT, SMALLINT, INT, BIGINT whose limits
    strictly enclose [min, max]; floats take FLOAT when strictly inside the
    single-precision range. The range comes from one aggregate over all
    columns; NaN is ignored.
    """
    int_limits = (("TINYINT", 2**7), ("SMALLINT", 2**15), ("INT", 2**31), ("BIGINT", 2**63))
    float_max = 3.4028235e38
    rows = []
    for field in df.schema.fields:
        dt = field.dataType
        if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            kind = "int"
        elif isinstance(dt, (T.FloatType, T.DoubleType)):
            kind = "float"
        else:
            continue
        rows.append((field.name, dt.simpleString().upper(), kind))
    if not rows:
        return df.sparkSession.createDataFrame([], NARROW_REPORT_SCHEMA)
    aggs = []
    for name, _stored, kind in rows:
        c = F.col(name).cast("double")
        v = F.when(~F.isnan(c), c) if kind == "float" else c
        aggs += [F.min(v).alias(f"{name}__min"), F.max(v).alias(f"{name}__max")]
    wide = df.agg(*aggs)
    structs = []
    for name, stored, kind in rows:
        lo, hi = F.col(f"{name}__min"), F.col(f"{name}__max")
        stored_type = stored
        if kind == "int":
            narrow = F.when(lo.isNull(), F.lit(stored_type))
            for tname, lim in int_limits:
                narrow = narrow.when((lo > F.lit(-float(lim))) & (hi < F.lit(float(lim - 1))), F.lit(tname))
            narrow = narrow.otherwise(F.lit("BIGINT"))
        else:
            narrow = (
                F.when(lo.isNull(), F.lit(stored_type))
                .when((lo > F.lit(-float_max)) & (hi < F.lit(float_max)), F.lit("FLOAT"))
                .otherwise(F.lit("DOUBLE"))
            )
        structs.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(stored_type).alias("stored_type"),
                lo.alias("min_value"),
                hi.alias("max_value"),
                narrow.alias("narrow_type"),
            )
        )
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def narrow_types(df: DataFrame, report: Mapping[str, str]) -> DataFrame:
    """Cast columns to the types a ``narrow_type_report`` chose (column -> type name)."""
    names = {"TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int", "BIGINT": "bigint", "FLOAT": "float", "DOUBLE": "double"}
    return df.withColumns({c: F.col(c).cast(names[t]) for c, t in report.items() if c in df.columns})
