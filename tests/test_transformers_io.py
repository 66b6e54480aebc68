"""ML transformers save and load; CSV input binds columns by name.

The CSV rows are made up for the test.
"""

from __future__ import annotations

import tempfile

from pyspark.ml import Pipeline, PipelineModel

from meterwise.operators.transformers import CategoricalLabeler, FeaturePreprocessor, FeatureSelector
from meterwise.plans.combined import combined_training_rows
from meterwise.schemas import RAW_BUILDINGS, RAW_WEATHER
from meterwise.sources.tables import read_csv_typed


def test_pipeline_round_trip(spark, small_dir):
    rows = combined_training_rows(spark, small_dir)
    pipe = Pipeline(stages=[FeaturePreprocessor(narrowTypes=False), FeatureSelector(featureType="categorical"), CategoricalLabeler()])
    model = pipe.fit(rows)
    path = tempfile.mkdtemp(prefix="meterwise-model-") + "/model"
    model.write().save(path)
    loaded = PipelineModel.load(path)
    out = loaded.transform(rows)
    assert out.columns == ["building_id", "site_id", "primary_use", "precip_depth_1_hr_bin"]
    assert dict(out.dtypes)["building_id"] == "string"


def test_csv_binds_by_name(spark):
    folder = tempfile.mkdtemp(prefix="meterwise-csv-")
    with open(f"{folder}/buildings.csv", "w") as f:
        f.write("year_built,primary_use,building_id,site_id,floor_count,square_feet\n")
        f.write("2008.0,Office,7,1,,1200\n")
    b = read_csv_typed(spark, f"{folder}/buildings.csv", RAW_BUILDINGS).first()
    assert (b.building_id, b.site_id, b.year_built, b.floor_count, b.square_feet) == (7, 1, 2008, None, 1200)
    with open(f"{folder}/weather.csv", "w") as f:
        f.write("timestamp,site_id,air_temperature,wind_speed\n2016-01-01 00:00:00,1,NaN,2.5\n")
    w = read_csv_typed(spark, f"{folder}/weather.csv", RAW_WEATHER).first()
    assert w.air_temperature is None and w.wind_speed == 2.5 and w.cloud_coverage is None
