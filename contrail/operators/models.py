"""Arrival-delay models trained with Spark ML on 2014 flights and scored on 2015 flights.

Features use only what is known before departure: carrier, month, weekday, scheduled departure
hour, distance and scheduled elapsed time. Categorical fields are indexed and one-hot encoded
(unseen values get their own slot), missing numbers count as 0, and everything is assembled into
one sparse vector. Training and scoring are distributed
Spark ML jobs; only the fitted coefficients reach the driver.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import measure, operated
from contrail.workspace import fresh_dir

# Carrier, departure hour, month and weekday carry most of the signal; one-hot airports and
# routes add thousands of sparse columns that overfit a year of training rows.
_CATEGORICAL = ["UniqueCarrier", "dep_hour_c", "month_c", "dow_c"]
_NUMERIC = ["distance", "crs_elapsed"]


def delay_examples(flights: DataFrame) -> DataFrame:
    """Operated flights with a numeric arrival delay, their pre-departure features and targets."""
    arr = measure("ArrDelay")
    ex = flights.filter(operated() & arr.isNotNull())
    dist, elapsed = measure("Distance"), measure("CRSElapsedTime")
    return ex.select(
        "Year",
        "UniqueCarrier",
        F.col("Month").cast("string").alias("month_c"),
        F.col("DayOfWeek").cast("string").alias("dow_c"),
        F.expr("CRSDepTime div 100").cast("string").alias("dep_hour_c"),
        F.coalesce(dist.cast("double"), F.lit(0.0)).alias("distance"),
        F.coalesce(elapsed.cast("double"), F.lit(0.0)).alias("crs_elapsed"),
        arr.cast("double").alias("arr_delay"),
        (arr >= 15).cast("double").alias("late"),
    )


def _feature_stages() -> list:
    idx = StringIndexer(inputCols=_CATEGORICAL, outputCols=[f"{c}_i" for c in _CATEGORICAL],
                        handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in _CATEGORICAL],
                        outputCols=[f"{c}_v" for c in _CATEGORICAL], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in _CATEGORICAL] + _NUMERIC,
                          outputCol="features", handleInvalid="keep")
    return [idx, ohe, asm]


def _saved(model: PipelineModel, path: str) -> PipelineModel:
    """Save the fitted model and return it as loaded back from ``path``.

    Scoring uses the loaded copy: it holds only the fitted parameters, while the in-memory
    model keeps a training summary tied to the session, which can fail to serialize once the
    session has used observed metrics.
    """
    _check_model_folder(path)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _check_model_folder(path: str) -> None:
    """Refuse to overwrite a local folder that is not a saved model (``metadata`` + ``stages``)."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local or not os.path.isdir(local) or not os.listdir(local):
        return
    if not {"metadata", "stages"} <= set(os.listdir(local)):
        raise ValueError(f"{path!r} is not a saved model; refusing to replace it")


@dataclass
class ClassifierResult:
    model: PipelineModel
    n_train: int
    n_test: int
    auc: float


def train_delay_classifier(flights: DataFrame, train_year: int = 2014, test_year: int = 2015,
                           model_path: str | None = None) -> ClassifierResult:
    """Logistic regression for P(arrival delay >= 15 minutes); AUC measured on ``test_year``.

    The model is saved to ``model_path`` (default a fresh folder under the work root).
    """
    if model_path:
        _check_model_folder(model_path)
    ex = delay_examples(flights)
    train = ex.filter(F.col("Year") == train_year)
    test = ex.filter(F.col("Year") == test_year)
    lr = LogisticRegression(featuresCol="features", labelCol="late", maxIter=60, regParam=0.01,
                            elasticNetParam=0.0, standardization=True)
    fitted = Pipeline(stages=_feature_stages() + [lr]).fit(train)
    model = _saved(fitted, model_path or fresh_dir(flights.sparkSession, "delay-classifier"))
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    return ClassifierResult(model, train.count(), test.count(), float(auc))


@dataclass
class RegressorResult:
    model: PipelineModel
    n_train: int
    n_test: int
    mae: float
    baseline_mae: float


def train_delay_regressor(flights: DataFrame, train_year: int = 2014, test_year: int = 2015,
                          model_path: str | None = None) -> RegressorResult:
    """Linear model of arrival-delay minutes fitted with a Huber loss, aimed at the median.

    Delays are skewed, so least squares would predict the mean; a Huber loss with a small
    threshold behaves like absolute error and moves the fit towards the conditional median,
    which minimises absolute error. A final stage shifts predictions by the median training
    residual. The baseline is the constant training median.
    """
    if model_path:
        _check_model_folder(model_path)
    ex = delay_examples(flights)
    train = ex.filter(F.col("Year") == train_year)
    test = ex.filter(F.col("Year") == test_year)
    lin = LinearRegression(featuresCol="features", labelCol="arr_delay", loss="huber",
                           epsilon=1.01, maxIter=100, regParam=0.01, elasticNetParam=0.0)
    fitted = _saved(Pipeline(stages=_feature_stages() + [lin]).fit(train),
                    fresh_dir(flights.sparkSession, "delay-regressor-fit"))
    offset = (fitted.transform(train)
              .agg(F.percentile_approx(F.col("arr_delay") - F.col("prediction"), 0.5, 10000))
              .first()[0])
    shift = SQLTransformer(statement=f"SELECT *, prediction + ({float(offset)!r}) AS delay_pred "
                                     "FROM __THIS__")
    model = _saved(PipelineModel(stages=fitted.stages + [shift]),
                   model_path or fresh_dir(flights.sparkSession, "delay-regressor"))
    median = train.agg(F.percentile_approx("arr_delay", 0.5, 10000)).first()[0]
    errors = model.transform(test).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("arr_delay") - F.col("delay_pred"))).alias("mae"),
        F.avg(F.abs(F.col("arr_delay") - F.lit(float(median)))).alias("baseline"))
    row = errors.first()
    return RegressorResult(model, train.count(), int(row["n"]), float(row["mae"] or 0.0),
                           float(row["baseline"] or 0.0))
