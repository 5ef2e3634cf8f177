"""Valuation jobs: train, score, evaluate and round-trip the P/E model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisift.config import DEFAULT, ScreenConfig
from equisift.operators import factors as FX
from equisift.operators import valuation as V
from equisift.plans import inputs as I
from equisift.plans.factor_jobs import factor_model_fits
from equisift.sources.storage import work_path


def _inputs(spark, root):
    return I.table(spark, root, "valuation_inputs")


def _trained(spark, root, path: str | None = None) -> V.PEModel:
    """Train on all companies, save with features and medians, and load back."""
    path = path or work_path(spark, "pe_model", unique=True)
    V.save_pe_model(V.train_pe_model(_inputs(spark, root)), path)
    return V.load_pe_model(spark, path)


def train_pe_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """(feature, median, importance) of the saved model."""
    return V.model_summary(spark, _trained(spark, root, path))


def predict_pe(spark: SparkSession, root: str) -> DataFrame:
    return V.predict_pe(_trained(spark, root), _inputs(spark, root)).select("ticker", "predicted_pe")


def pe_valuation(spark: SparkSession, root: str) -> DataFrame:
    return V.pe_valuation(_trained(spark, root), _inputs(spark, root))


def fair_value(predicted: DataFrame) -> DataFrame:
    """Fair price and upside for rows carrying predicted_pe, eps and current_price."""
    return V.fair_value(predicted).select("ticker", "predicted_pe", "fair_price", "upside_downside_pct")


def resolve_classification(spark: SparkSession, root: str) -> DataFrame:
    """Null or empty sector and industry as 'Unknown'; other values kept exactly."""
    def fix(c):
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(V.UNKNOWN)).otherwise(F.col(c)).alias(c)

    return _inputs(spark, root).select("ticker", fix("sector"), fix("industry"))


def undervalued_filter(spark: SparkSession, root: str, min_upside: float = 0.0) -> DataFrame:
    return V.undervalued_filter(pe_valuation(spark, root), min_upside)


def join_valuation(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    stocks = FX.sharpe_filter(I.universe(spark, root, cfg), factor_model_fits(spark, root, cfg), cfg.min_sharpe)
    return V.join_valuation(stocks, pe_valuation(spark, root)).select(
        "isin", "ticker", "expected_sharpe", "current_price", "eps", "predicted_pe", "fair_price", "upside_downside_pct"
    )


def pe_model_evaluation(spark: SparkSession, root: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return V.pe_model_evaluation(_inputs(spark, root), test_fraction, seed)


def tune_pe_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Errors of every forest setting; the chosen one is trained on all companies and saved at
    ``path``."""
    settings = V.tune_pe_model(_inputs(spark, root))
    chosen = settings.where("chosen").first()
    if chosen:
        params = {"maxDepth": chosen.max_depth, "minInstancesPerNode": chosen.min_leaf_rows}
        V.save_pe_model(V.train_pe_model(_inputs(spark, root), params=params), path or work_path(spark, "pe_model", unique=True))
    return settings


def pe_model_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Predictions of a freshly trained model and of its saved-and-loaded copy."""
    inputs = _inputs(spark, root)
    model = V.train_pe_model(inputs)
    path = path or work_path(spark, "pe_model", unique=True)
    V.save_pe_model(model, path)
    loaded = V.load_pe_model(spark, path)
    before = V.predict_pe(model, inputs).select("ticker", F.col("predicted_pe").alias("predicted_pe_saved"))
    after = V.predict_pe(loaded, inputs).select("ticker", F.col("predicted_pe").alias("predicted_pe_loaded"))
    return before.join(after, "ticker")
