"""Fill missing owner estimates from follower and review counts.

Owner counts span several orders of magnitude and grow roughly as a power
of followers and reviews, so the model is linear in logs:
``log1p(owners) ~ log1p(followers) + log1p(positive) + log1p(negative)``.
Spark ML fits it by distributed least squares (one aggregation pass over
the training rows), and prediction is a narrow projection.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.operators.latest import latest_snapshots

FEATURES = ["current_followers", "positive_reviews", "negative_reviews"]
_LOG_FEATURES = [f"_log_{c}" for c in FEATURES]


def _with_features(rows: DataFrame) -> DataFrame:
    logs = {f"_log_{c}": F.log1p(F.col(c).cast("double")) for c in FEATURES}
    ready = F.lit(True)
    for c in FEATURES:
        ready = ready & F.col(c).isNotNull() & (F.col(c) >= 0)
    return rows.withColumns(logs).withColumn("_ready", ready)


def _assemble(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_LOG_FEATURES, outputCol="_features", handleInvalid="keep").transform(rows)


def fit_owner_model(rows: DataFrame, reg_param: float = 1e-3) -> LinearRegressionModel:
    """Fit on rows that have an owner estimate above zero and all three counts."""
    train = _with_features(rows).filter(
        F.col("_ready") & F.col("owner_estimation").isNotNull() & (F.col("owner_estimation") > 0)
    )
    train = _assemble(train).withColumn("_label", F.log1p(F.col("owner_estimation").cast("double")))
    lr = LinearRegression(featuresCol="_features", labelCol="_label", regParam=reg_param, solver="normal")
    return lr.fit(train.select("_features", "_label"))


def owner_estimate_imputation(metrics: DataFrame) -> DataFrame:
    """The latest snapshots with missing owner estimates filled in by the fitted model.

    ``imputed`` marks filled rows; stored estimates are kept as they are.
    Rows missing a count as well stay NULL.
    """
    latest = latest_snapshots(metrics).select(
        "app_id", "scrape_date", "title_name", *FEATURES, "owner_estimation"
    )
    model = fit_owner_model(latest)
    ready = _assemble(_with_features(latest))
    scored = model.setFeaturesCol("_features").setPredictionCol("_log_pred").transform(ready.filter("_ready"))
    scored = scored.unionByName(
        _with_features(latest).filter(~F.col("_ready")).withColumn("_log_pred", F.lit(None).cast("double")),
        allowMissingColumns=True,
    )
    predicted = F.greatest(F.lit(0), F.round(F.expm1(F.col("_log_pred")))).cast("bigint")
    filled = F.coalesce(F.col("owner_estimation"), predicted)
    return scored.select(
        "app_id",
        "scrape_date",
        "title_name",
        *FEATURES,
        filled.alias("owner_estimation"),
        (F.col("owner_estimation").isNull() & predicted.isNotNull()).alias("imputed"),
    )
