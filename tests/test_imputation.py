import statistics

from pyspark.sql import functions as F

from snaplake import jobs
from snaplake.operators import imputation
from snaplake.operators.latest import latest_snapshots
from snaplake.sources.tables import read_table
from tests.conftest import data_folder


def test_imputation_fills_only_missing_estimates(spark):
    folder = data_folder("sf0.01")
    out = jobs.owner_estimate_imputation(spark, folder)
    latest = latest_snapshots(read_table(spark, folder, "app_metrics"))
    assert out.count() == latest.count()
    joined = out.alias("o").join(latest.alias("l"), ["app_id", "scrape_date"])
    kept = joined.filter(F.col("l.owner_estimation").isNotNull())
    assert kept.filter(F.col("o.owner_estimation") != F.col("l.owner_estimation")).count() == 0
    assert kept.filter("imputed").count() == 0
    filled = out.filter("imputed")
    assert filled.count() > 0
    assert filled.filter(F.col("owner_estimation").isNull() | (F.col("owner_estimation") < 0)).count() == 0


def test_held_out_accuracy_beats_median(spark):
    folder = data_folder("sf0.1")
    latest = latest_snapshots(read_table(spark, folder, "app_metrics"))
    known = latest.filter(
        F.col("owner_estimation").isNotNull() & (F.col("owner_estimation") > 0)
        & F.col("current_followers").isNotNull() & F.col("positive_reviews").isNotNull()
        & F.col("negative_reviews").isNotNull()
    )
    # Hold out whole games, so the model cannot memorise a game's level.
    held = F.abs(F.hash("app_id")) % 5 == 0
    train, test = known.filter(~held), known.filter(held)
    model = imputation.fit_owner_model(train)
    scored = model.setFeaturesCol("_features").setPredictionCol("_p").transform(
        imputation._assemble(imputation._with_features(test))
    )
    rows = scored.select("owner_estimation", F.expm1("_p").alias("pred")).collect()
    assert len(rows) > 100
    median_owners = statistics.median(r.owner_estimation for r in train.select("owner_estimation").collect())
    model_err = statistics.median(abs(r.pred - r.owner_estimation) / r.owner_estimation for r in rows)
    base_err = statistics.median(abs(median_owners - r.owner_estimation) / r.owner_estimation for r in rows)
    assert model_err < 0.5 * base_err, (model_err, base_err)
