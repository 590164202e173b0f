"""A linear delay model that takes route, stop and calendar values as categories, not as magnitudes."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayflow.functions.features import squared_error
from delayflow.plans import learner
from delayflow.session import run_folder, written

CATEGORIES = range(5)  # route, stop, month, day of week and hour; the other features are magnitudes


def fit(train: DataFrame, scaler: list[tuple[float, float]], penalty: float) -> PipelineModel:
    """Fit base, effects and weights to ``label`` and ``features``, the squares of all but the base penalised.

    The model takes raw ``features`` and adds ``prediction``. A value that it has not seen has no effect.
    """
    columns = [f"CAST(features[{i}] + 0.0D AS STRING) AS category_{i}" for i in CATEGORIES]  # adding 0 turns -0.0 into 0.0
    scaled = []
    for i, (mean, std) in enumerate(scaler):
        if i not in CATEGORIES and std > 0:
            columns.append(f"(features[{i}] - DOUBLE('{mean!r}')) / DOUBLE('{std!r}') AS scaled_{i}")
            scaled.append(f"scaled_{i}")
    names, places, flags = ([f"{kind}_{i}" for i in CATEGORIES] for kind in ("category", "place", "flags"))
    rows, spread = train.agg(F.count(F.lit(1)), F.stddev_pop("label")).first()
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__"),
        StringIndexer(inputCols=names, outputCols=places, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=places, outputCols=flags, dropLast=True),  # the last place is that of unseen values
        VectorAssembler(inputCols=[*flags, *scaled], outputCol="design"),
        # The regression takes the mean of the squared errors, and its penalty in units of the label's deviation.
        LinearRegression(featuresCol="design", regParam=penalty * spread / rows, standardization=False, tol=1e-12,
                         maxIter=1000),
    ]).fit(train)


def categorical_delay_model(spark: SparkSession, data_dir: str, penalty: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Every test point's delay as predicted by the model with categories; null if there is nothing to train on.

    The fitted pipeline is saved as ``model`` for scoring jobs, and its mean squared error on the test points as the table
    ``test_error``.
    """
    folder = out_dir or run_folder(spark, "categorical_delay_model")
    points = written(learner.train_test_split(spark, data_dir), "points")
    train, test = points.where("is_train").select("label", "features"), points.where("not is_train")
    columns = ["msg_partition", "msg_offset", "batch_id", "label", "prediction"]
    if train.isEmpty():
        return test.withColumn("prediction", F.lit(None).cast("double")).select(*columns)
    model = fit(train, learner.scaler_of(points), penalty)
    model.write().overwrite().save(f"{folder}/model")
    scored = model.transform(test).select(*columns)
    scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg(squared_error(F.col("label"), F.col("prediction"))).alias("mse")) \
        .write.mode("overwrite").parquet(f"{folder}/test_error")
    return scored
