"""Delay models beat their stated bars on held-out 2015 flights, and planning outputs are sane."""

from __future__ import annotations

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from contrail.operators import models


def test_classifier_auc_and_saved_model(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="contrail-model-"), "clf")
    r = models.train_delay_classifier(flights, model_path=path)
    ex = models.delay_examples(flights)
    assert r.n_train == ex.filter("Year = 2014").count()
    assert r.n_test == ex.filter("Year = 2015").count()
    assert r.auc >= 0.57
    assert PipelineModel.load(path).transform(ex.limit(5)).count() == 5


def test_features_do_not_change_with_what_happens_after_departure(spark, sf0001):
    flights = spark.read.parquet(f"{sf0001}/flight_legs.parquet").filter("DepDelay <> 'NA'")
    later = ["DepTime", "DepDelay", "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "TaxiOut",
             "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
    changed = flights.withColumns({c: F.lit("77") for c in later})
    before, after = models.delay_examples(flights), models.delay_examples(changed)
    assert before.count() > 0
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_regressor_beats_constant_median(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    r = models.train_delay_regressor(flights)
    assert r.n_train > 0 and r.n_test > 0
    assert r.mae <= r.baseline_mae


def test_model_is_never_saved_over_other_files(spark, sf0001, tmp_path):
    import pytest

    target = tmp_path / "keep"
    target.mkdir()
    (target / "notes.txt").write_text("not a model")  # made up for the test
    flights = spark.read.parquet(f"{sf0001}/flight_legs.parquet")
    with pytest.raises(ValueError, match="not a saved model"):
        models.train_delay_classifier(flights, model_path=str(target))
    assert (target / "notes.txt").exists()
