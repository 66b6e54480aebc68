"""Column types learned on one table and kept for others, and the drift between feature tables."""

from __future__ import annotations

import pytest

from meterwise.operators.transformers import ColumnTypes, ColumnTypesModel
from meterwise.plans import model_inputs
from meterwise.session import new_table_path


def test_learned_types_survive_saving_and_reject_what_does_not_fit(spark):
    schema = "row_id long, floors long, area double, use string"
    train = spark.createDataFrame([(1, 3, 2.5, "office"), (2, None, None, None)], schema)
    path = new_table_path(spark, "types_test")
    ColumnTypes(passthrough=["row_id"], narrowFloats=True).fit(train).write().save(path)
    model = ColumnTypesModel.load(path)
    other = spark.createDataFrame([("school", 7.0, 40, 5, "x")], "use string, area double, floors int, row_id long, extra string")
    assert model.transform(train).schema == model.transform(other).schema
    assert model.transform(other).dtypes == [("row_id", "bigint"), ("floors", "tinyint"), ("area", "float"), ("use", "string")]
    assert model.transform(train).collect() == train.collect()
    for floors, area in ((1000, 1.0), (3, 1e300)):
        with pytest.raises(Exception, match="column (floors|area): .* does not fit (tinyint|float)"):
            model.transform(spark.createDataFrame([(1, floors, area, "")], schema)).collect()
    with pytest.raises(Exception, match="column floors: 3.5 does not fit tinyint"):
        model.transform(spark.createDataFrame([(1, 3.5, 1.0, "")], "row_id long, floors double, area double, use string")).collect()
    with pytest.raises(ValueError, match="floors"):
        model.transform(other.drop("floors"))


def test_drift_matches_plain_distributions(spark, small_dir):
    train, test = model_inputs.feature_tables(spark, small_dir)
    assert train.dtypes == test.dtypes and train.columns == model_inputs.MODEL_FEATURES
    a, b = train.toPandas(), test.toPandas()
    got = {r.feature: r for r in model_inputs.feature_drift(spark, small_dir).collect()}
    assert list(got) and set(got) == set(train.columns)
    for name, r in got.items():
        x, y = a[name].dropna(), b[name].dropna()
        assert (r.train_null_share, r.test_null_share) == (pytest.approx(a[name].isna().mean()), pytest.approx(b[name].isna().mean()))
        if r.role == "categorical":
            p, q = x.astype(str).value_counts(normalize=True), y.astype(str).value_counts(normalize=True)
            distance, new = p.sub(q, fill_value=0).abs().sum() / 2, (~y.astype(str).isin(p.index)).mean()
        else:
            x, y = x.astype(float).round(9), y.astype(float).round(9)
            points = sorted({*x, *y})
            distance = abs(x.sort_values().searchsorted(points, "right") / len(x) - y.sort_values().searchsorted(points, "right") / len(y)).max()
            new = (~y.between(x.min(), x.max())).mean()
        assert (r.distance, r.new_share) == (pytest.approx(distance, abs=1e-9), pytest.approx(new, abs=1e-9)), name
