"""Listing and universe jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equisift.config import DEFAULT, ScreenConfig
from equisift.operators import universe as U
from equisift.plans.inputs import listings, table
from equisift.sources.storage import work_path
from equisift.sources.tables import table_path


def _raw(spark, root):
    """Both lists as they are.  Exchanges add and drop columns, so no schema is demanded."""
    return U.listing_scan(*(spark.read.parquet(table_path(root, name)) for name in ("nse_listings", "bse_listings")))


def listing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Both exchange files by column name, values untouched."""
    return _raw(spark, root)


def normalize_listings(spark: SparkSession, root: str) -> DataFrame:
    return U.normalize_listings(_raw(spark, root))


def valid_listings(spark: SparkSession, root: str) -> DataFrame:
    return U.valid_listings(U.normalize_listings(_raw(spark, root)))


def listing_drop_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows that validation drops, per exchange and reason."""
    return U.listing_drop_counts(U.normalize_listings(_raw(spark, root)))


def dedupe_symbol(spark: SparkSession, root: str) -> DataFrame:
    return U.dedupe_symbol(U.valid_listings(U.normalize_listings(_raw(spark, root))))


def ingest_listings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load, normalise, validate and deduplicate both lists; replace the stored listings
    table at ``target`` (a fresh folder by default) and return it."""
    target = target or work_path(spark, "listings", unique=True)
    listings(spark, root).write.mode("overwrite").parquet(target)
    listing_drop_counts(spark, root).write.mode("overwrite").parquet(f"{target}_dropped")
    return spark.read.parquet(target)


def combine_listings(spark: SparkSession, root: str) -> DataFrame:
    return U.combine_listings(listings(spark, root)).select("exchange", "symbol", "isin", "ticker", "name", "ord", "priority")


def available_companies(spark: SparkSession, root: str) -> DataFrame:
    return U.available_companies(table(spark, root, "companies"))


def resolve_exchange(spark: SparkSession, root: str) -> DataFrame:
    return U.resolve_exchange(U.available_companies(table(spark, root, "companies")), listings(spark, root))


def dedupe_isin(spark: SparkSession, root: str) -> DataFrame:
    return U.dedupe_isin(resolve_exchange(spark, root))


def build_universe(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, companies: DataFrame | None = None,
                   target: str | None = None) -> DataFrame:
    """The screening universe, written to ``target`` (a fresh folder by default)."""
    comp = companies if companies is not None else table(spark, root, "companies")
    universe = U.build_universe(comp, listings(spark, root), cfg.limit)
    target = target or work_path(spark, "universe", unique=True)
    universe.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def universe_from_companies(spark: SparkSession, root: str, companies: DataFrame) -> DataFrame:
    """The universe for a given companies table (the NSE list when none is available)."""
    return U.build_universe(companies, listings(spark, root))


def limit_universe(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return U.build_universe(table(spark, root, "companies"), listings(spark, root), n)


def listing_name_matches(spark: SparkSession, root: str, min_similarity: float = 0.8) -> DataFrame:
    """Companies that the exchanges list under different ISINs, found by their names."""
    return U.listing_name_matches(listings(spark, root), min_similarity)


def listing_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return U.listing_conflicts(listings(spark, root))
