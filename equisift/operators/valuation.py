"""P/E valuation: a regularised random forest of P/E on operating metrics, fair price and
valuation upside.

Training rows are companies with a finite, positive P/E.  Missing or NaN features take the
feature's median over the training rows (the lower middle value for an even count), and the
medians are saved with the forest so scoring after a reload imputes exactly as training did.
MLlib's forest samples rows per partition, so the training rows are hash-partitioned on the
ticker into a fixed number of partitions and sorted within them: the same rows always give
the same model.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equisift.config import PE_FEATURES
from equisift.functions.numbers import clean_double
from equisift.functions.ordering import with_position

FOREST_DEFAULTS = {"numTrees": 100, "maxDepth": 6, "minInstancesPerNode": 5, "seed": 42}
# Partitions in which the forest is trained.  MLlib samples rows by partition, so the model
# depends on it; raise it with the number of training rows.
TRAIN_PARTITIONS = 8
MEDIAN_ACCURACY = 8000
UNKNOWN = "Unknown"


@dataclass
class PEModel:
    """A fitted forest with the feature list and the imputation medians it was trained with."""

    pipeline: PipelineModel
    features: list
    medians: dict

    def importances(self) -> list:
        forest = self.pipeline.stages[-1]
        return [float(v) for v in forest.featureImportances.toArray()]


def _finite(col):
    c = clean_double(col)
    return c.isNotNull() & (F.abs(c) != float("inf"))


def training_rows(inputs: DataFrame) -> DataFrame:
    """valuation_inputs rows whose current_pe is finite and positive."""
    return inputs.where(_finite("current_pe") & (clean_double("current_pe") > 0))


def feature_medians(train: DataFrame, features=PE_FEATURES) -> dict:
    """Lower-middle median of each feature over the training rows (nulls and NaN ignored).

    Approximate quantiles on either side of the middle bracket each median.  What lies below
    the bracket is counted, and only the values inside it, a two-thousandth of all, are put
    in order, so no task holds a feature's values.
    """
    cleaned = train.select(*[clean_double(f).alias(f) for f in features])
    near = [0.5 - 2 / MEDIAN_ACCURACY, 0.5 + 2 / MEDIAN_ACCURACY]
    ends = cleaned.agg(*[F.percentile_approx(f, near, MEDIAN_ACCURACY).alias(f) for f in features]).first()
    known = [f for f in features if ends[f]]
    if not known:
        return dict.fromkeys(features)
    counts = cleaned.agg(*[F.count(f).alias(f"n_{f}") for f in known],
                         *[F.count_if(F.col(f) < ends[f][0]).alias(f"below_{f}") for f in known]).first()
    pairs = cleaned.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.lit(ends[f][0]).alias("low"),
                                                       F.lit(ends[f][1]).alias("high")) for f in known])))
    inside = pairs.where("value BETWEEN low AND high").groupBy("feature", "value").count()
    upto = F.sum("count").over(Window.partitionBy("feature").orderBy("value"))
    place = F.create_map(*[F.lit(v) for f in known for v in (f, (counts[f"n_{f}"] - 1) // 2 - counts[f"below_{f}"])])
    middle = inside.withColumn("upto", upto).where(F.col("upto") > place[F.col("feature")]).groupBy("feature").agg(F.min("value"))
    return dict.fromkeys(features) | {f: float(v) for f, v in middle.collect()}


def impute(df: DataFrame, features, medians: dict) -> DataFrame:
    """Replace null or NaN features by the training medians."""
    filled = [
        F.coalesce(clean_double(f), F.lit(medians.get(f)).cast("double"), F.lit(0.0)).alias(f"_x_{f}") for f in features
    ]
    return df.select("*", *filled)


def _forest(features, params: dict) -> Pipeline:
    assembler = VectorAssembler(inputCols=[f"_x_{f}" for f in features], outputCol="_features")
    forest = RandomForestRegressor(featuresCol="_features", labelCol="_label", predictionCol="predicted_pe", **params)
    return Pipeline(stages=[assembler, forest])


def train_pe_model(inputs: DataFrame, features=PE_FEATURES, params: dict | None = None,
                   partitions: int = TRAIN_PARTITIONS, medians: dict | None = None) -> PEModel:
    """Fit the forest on ``inputs`` (valuation_inputs rows; the label filter is applied).  The
    same rows in any order, ``params`` and ``partitions`` give the same model.  ``medians``
    saves working them out again for the same rows."""
    features = list(features)
    opts = dict(FOREST_DEFAULTS, **(params or {}))
    train = training_rows(inputs)
    medians = medians or feature_medians(train, features)
    rows = (
        impute(train, features, medians)
        .withColumn("_label", clean_double("current_pe"))
        .repartition(partitions, "ticker")
        .sortWithinPartitions("ticker", "_label", *[f"_x_{f}" for f in features])
    )
    pipeline = _forest(features, opts).fit(rows)
    return PEModel(pipeline, features, medians)


def predict_pe(model: PEModel, inputs: DataFrame) -> DataFrame:
    """Add ``predicted_pe`` to every input row; missing features take the medians."""
    scored = model.pipeline.transform(impute(inputs, model.features, model.medians))
    return scored.drop("_features", *[f"_x_{f}" for f in model.features])


def save_pe_model(model: PEModel, path: str) -> None:
    """Write the forest and its medians under ``path``, replacing an earlier model."""
    spark = SparkSession.getActiveSession()
    model.pipeline.write().overwrite().save(f"{path}/forest")
    schema = T.StructType(
        [T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType()), T.StructField("median", T.DoubleType())]
    )
    rows = [(i, f, model.medians.get(f)) for i, f in enumerate(model.features)]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/medians")


def load_pe_model(spark: SparkSession, path: str) -> PEModel:
    pipeline = PipelineModel.load(f"{path}/forest")
    rows = spark.read.parquet(f"{path}/medians").orderBy("position").collect()
    return PEModel(pipeline, [r["feature"] for r in rows], {r["feature"]: r["median"] for r in rows})


def model_summary(spark: SparkSession, model: PEModel) -> DataFrame:
    """One row per feature: median and importance."""
    imp = model.importances()
    rows = [(f, model.medians.get(f), imp[i]) for i, f in enumerate(model.features)]
    return spark.createDataFrame(rows, "feature string, median double, importance double")


def fair_value(predicted: DataFrame) -> DataFrame:
    """fair_price = predicted_pe × eps; upside = 100 × (fair_price / current_price - 1),
    null unless the price is positive and the fair price known."""
    fair = F.col("predicted_pe") * F.col("eps")
    price = clean_double("current_price")
    upside = F.when((price > 0) & fair.isNotNull(), 100 * (fair / price - 1))
    return predicted.withColumn("fair_price", fair).withColumn("upside_downside_pct", upside)


def resolve_classification(df: DataFrame) -> DataFrame:
    """Null, empty or 'Unknown' sector and industry become 'Unknown'; others stay as stored."""
    def fix(c):
        return F.when(F.col(c).isNull() | (F.col(c) == "") | (F.col(c) == UNKNOWN), F.lit(UNKNOWN)).otherwise(F.col(c))

    return df.withColumn("sector", fix("sector")).withColumn("industry", fix("industry"))


def pe_valuation(model: PEModel | None, inputs: DataFrame) -> DataFrame:
    """Value every stock with a valuation_inputs row; without a model, none has a value."""
    predicted = predict_pe(model, inputs) if model else inputs.withColumn("predicted_pe", F.lit(None).cast("double"))
    valued = fair_value(predicted)
    return resolve_classification(valued).select(
        "ticker",
        "sector",
        "industry",
        clean_double("current_price").alias("current_price"),
        "eps",
        clean_double("current_pe").alias("current_pe"),
        "predicted_pe",
        "fair_price",
        "upside_downside_pct",
    )


def undervalued_filter(valued: DataFrame, min_upside: float = 0.0) -> DataFrame:
    """Valued stocks whose upside is non-null, not NaN and strictly above ``min_upside``."""
    up = F.col("upside_downside_pct")
    return valued.where(up.isNotNull() & ~F.isnan(up) & (up > float(min_upside))).select(
        "ticker",
        "current_price",
        "fair_price",
        up.alias("valuation_upside_pct"),
        F.col("current_pe").alias("actual_pe"),
        "predicted_pe",
    )


def join_valuation(stocks: DataFrame, valued: DataFrame) -> DataFrame:
    """Attach valuations by exact ticker; stocks without valuation inputs drop out."""
    return stocks.join(valued, "ticker")


def held_out_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = 42):
    """Split by a seeded hash draw per ticker: independent of partitioning and order."""
    draw = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("ticker")), F.lit(1_000_000)) / 1_000_000.0
    marked = rows.withColumn("_test", draw < float(test_fraction))
    return marked.where(~F.col("_test")).drop("_test"), marked.where(F.col("_test")).drop("_test")


def pe_model_evaluation(inputs: DataFrame, test_fraction: float = 0.2, seed: int = 42, params: dict | None = None) -> DataFrame:
    """Held-out RMSE of the forest against predicting the training mean; both null if no row
    is left to train on or to predict."""
    train, test = held_out_split(training_rows(inputs), test_fraction, seed)
    if train.isEmpty() or test.isEmpty():
        return inputs.sparkSession.createDataFrame(
            [(train.count(), test.count(), None, None)], "n_train long, n_test long, rmse_model double, rmse_mean double")
    model = train_pe_model(train, params=params)
    mean_label = train.agg(F.avg(clean_double("current_pe"))).scalar()
    scored = predict_pe(model, test).select(
        (F.col("predicted_pe") - clean_double("current_pe")).alias("e_model"),
        (mean_label - clean_double("current_pe")).alias("e_mean"),
    )
    n_train = train.agg(F.count(F.lit(1))).scalar()
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.col("e_model") * F.col("e_model"))).alias("rmse_model"),
        F.sqrt(F.avg(F.col("e_mean") * F.col("e_mean"))).alias("rmse_mean"),
    ).select(n_train.cast("long").alias("n_train"), F.col("n_test").cast("long"), "rmse_model", "rmse_mean")


# Settings to choose from: depth of the trees and rows that a leaf must hold.
DEPTHS, LEAF_ROWS = (3, 6, 9), (1, 5, 20)
FITS_AT_ONCE = 8


def tune_pe_model(inputs: DataFrame, folds: int = 5, seed: int = 42, trees: int = 100) -> DataFrame:
    """Cross-validated errors of the forest by ``max_depth`` and ``min_leaf_rows``.

    A seeded draw deals the training rows into ``folds`` of equal size, give or take one.  Each
    row is predicted once per setting, by trees and feature medians of the other folds.  The
    smallest error is ``chosen``; ties go to the simpler forest.  With fewer than two training
    rows there are no errors and nothing is chosen.
    """
    spark = inputs.sparkSession
    draw = F.xxhash64(F.lit(int(seed)), "ticker")
    rows = with_position(training_rows(inputs), draw, "_place", order=[draw, F.col("ticker")])
    rows = rows.withColumn("_fold", F.col("_place") % folds).persist()
    n = rows.count()
    label = clean_double("current_pe")

    def known_without(fold):
        others = rows.where(F.col("_fold") != fold)
        return others, feature_medians(others), others.agg(F.avg(label)).first()[0]

    def errors(job):
        (depth, leaf), (fold, (train, medians, mean)) = job
        params = {"numTrees": trees, "maxDepth": depth, "minInstancesPerNode": leaf, "seed": seed}
        model = train_pe_model(train, params=params, medians=medians)
        test = rows.where(F.col("_fold") == fold)
        squared = lambda guess: F.sum((guess - label) * (guess - label))
        return (depth, leaf), predict_pe(model, test).agg(squared(F.col("predicted_pe")), squared(F.lit(mean))).first()

    settings = [(depth, leaf) for depth in DEPTHS for leaf in LEAF_ROWS]
    total = {s: [0.0, 0.0] for s in settings}
    if n >= 2:
        parts = range(min(folds, n))
        with ThreadPool(FITS_AT_ONCE) as pool:
            known = list(zip(parts, pool.map(known_without, parts)))
            for setting, found in pool.map(errors, [(s, k) for s in settings for k in known]):
                total[setting] = [a + b for a, b in zip(total[setting], found)]
    rows.unpersist()
    best = min(settings, key=lambda s: (total[s][0], s[0], -s[1])) if n >= 2 else None
    mean_error = (total[settings[0]][1] / n) ** 0.5 if n >= 2 else None
    table = [(*s, n if best else 0, (total[s][0] / n) ** 0.5 if best else None, mean_error, s == best) for s in settings]
    return spark.createDataFrame(table, "max_depth int, min_leaf_rows int, n_rows long, rmse double, rmse_mean double, chosen boolean")
