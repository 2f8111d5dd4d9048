"""Wine quality baseline: seeded split, elastic-net regression, test metrics, a logged run and a version."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.learn.tracking import shared_tracker
from freshet.operators import metrics
from freshet.sources.tables import read_table

MEASUREMENTS = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
                "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]
SPLIT_SEED = 42
TEST_FRACTION = 0.25
_HASH_RANGE = 1 << 30


def hash_fraction(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_RANGE)).cast("double") / F.lit(float(_HASH_RANGE))


def split_part(key: Column, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> Column:
    """'test' for keys whose hash falls in the lowest ``test_fraction``, else 'train'."""
    return F.when(hash_fraction(key, seed) < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 75/25 train-test split of wine samples, independent of partitioning."""
    wine = read_table(spark, data_dir, "wine_samples", ["sample_id"])
    return wine.select("sample_id", split_part(F.col("sample_id")).alias("part"))


def elastic_net(alpha: float, l1_ratio: float, label_std: float) -> tuple[float, float]:
    """MLlib (regParam, elasticNetParam) that minimise
    ``mse / 2 + alpha * (l1_ratio * |w|_1 + (1 - l1_ratio) / 2 * |w|_2^2)`` with unscaled features.

    MLlib scales the label by its standard deviation and its regularisation
    with it; undoing that gives these values (``standardization=False``).
    """
    reg = alpha * l1_ratio + alpha * (1 - l1_ratio) * label_std
    return reg, (alpha * l1_ratio / reg if reg else 0.0)


def fit_elastic_net(train: DataFrame, features: list[str], label: str, alpha: float, l1_ratio: float):
    std = train.agg(F.stddev_pop(F.col(label).cast("double"))).first()[0] or 0.0
    reg, mix = elastic_net(alpha, l1_ratio, std)
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(train)
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=mix,
                          standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12)
    return lr.fit(assembled)


def wine_elastic_net(spark: SparkSession, data_dir: str, alpha: float = 0.5, l1_ratio: float = 0.5) -> DataFrame:
    """Split, fit an elastic net of quality, report RMSE, MAE and R-squared on test; log and register."""
    wine = read_table(spark, data_dir, "wine_samples", ["sample_id", "quality"] + MEASUREMENTS)
    complete = wine.dropna(subset=MEASUREMENTS).withColumn("part", split_part(F.col("sample_id"))).cache()
    train = complete.where(F.col("part") == "train")
    test = complete.where(F.col("part") == "test")
    model = fit_elastic_net(train, MEASUREMENTS, "quality", alpha, l1_ratio)
    scored = model.transform(VectorAssembler(inputCols=MEASUREMENTS, outputCol="features").transform(test))
    m = metrics.regression_metrics(scored, "quality", "prediction", []).first()
    counts = complete.groupBy("part").count().collect()
    n = {r["part"]: r["count"] for r in counts}
    tracker = shared_tracker(spark)
    run = tracker.log_run("wine_quality", {"alpha": alpha, "l1_ratio": l1_ratio},
                          {"rmse": m.rmse, "mae": m.mae, "r2": m.r2},
                          {"objective": list(model.summary.objectiveHistory)})
    tracker.register("wine_elastic_net", model, f"alpha={alpha} l1_ratio={l1_ratio}", run)
    complete.unpersist()
    row = (float(alpha), float(l1_ratio), int(n.get("train", 0)), int(n.get("test", 0)), m.rmse, m.mae, m.r2)
    return spark.createDataFrame([row], "alpha double, l1_ratio double, train_rows bigint, test_rows bigint, "
                                        "rmse double, mae double, r2 double")


def run_history(spark: SparkSession, data_dir: str, alphas: tuple[float, ...] = (0.1, 0.5, 1.0),
                l1_ratio: float = 0.5) -> DataFrame:
    """Train the wine model for several penalties, then list the runs of all training jobs.

    One long table (experiment, run_id, kind, key, step, value, text) of
    parameters, metrics and loss curves from the run log that the jobs share.
    """
    for alpha in alphas:
        wine_elastic_net(spark, data_dir, alpha, l1_ratio)
    return shared_tracker(spark).history()
