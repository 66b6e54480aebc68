"""Splits of a combined table that is stored by month."""

from __future__ import annotations

import re

from compare import same_rows
from test_plans import plan_text

from meterwise.plans import combined, splits
from meterwise.session import new_table_path


def test_the_holdout_reads_its_own_months_only(spark, small_dir):
    path = new_table_path(spark, "combined_by_month")
    combined.write_by_month(combined.combined_training_rows(spark, small_dir), path)
    train, holdout = splits.split_stored(spark, path)
    assert same_rows(holdout.collect(), splits.holdout_rows(spark, small_dir).select(holdout.columns).collect())
    assert train.count() == splits.train_rows(spark, small_dir).count()
    assert re.search(r"PartitionFilters: \[[^]]*utc_month#\d+ >= ", plan_text(holdout))


def test_months_are_written_in_few_files(spark, small_dir, tmp_path):
    for name in ("buildings", "weather_train"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    readings = spark.read.parquet(f"{small_dir}/meter_readings.parquet")
    readings.repartition(6).write.parquet(f"{tmp_path}/meter_readings.parquet")
    got = combined.combine_training_data(spark, str(tmp_path))
    assert same_rows(got.collect(), combined.combined_training_rows(spark, small_dir).select(got.columns).collect())
    files = got.inputFiles()  # a month's readings come from all six files, but go to one task
    assert len(files) == len({re.search("utc_month=([^/]*)", f)[1] for f in files})
