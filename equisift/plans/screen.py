"""The monthly screen as a resumable run of materialised stages.

Stages are written as Parquet under the run folder (inside the session's checkpoint folder
by default).  Reading a finished stage back cuts the lineage, so a lost executor only
recomputes the stage in flight, and a rerun with the same ``run_dir`` skips every stage
whose ``_SUCCESS`` marker exists.  The folder belongs to one state of the input files and one
set of parameters: when a table changes, the next screen starts afresh.

    universe ─┐
              ├─ daily closes (look-back, universe only) ─ weekly grid + returns ─ fits ─┐
    listings ─┘                                                                         ├─ candidates ─ snapshot
    valuation inputs ─ P/E model ─ valuations ───────────────────────────────────────────┤
    key metrics + annual statements ─ fundamentals ──────────────────────────────────────┘
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equisift.config import DEFAULT, FACTORS, ScreenConfig
from equisift.functions.text import to_symbol
from equisift.operators import factors as FX
from equisift.operators import fundamentals as FU
from equisift.operators import prices as P
from equisift.operators import universe as U
from equisift.operators import valuation as V
from equisift.plans import inputs as I
from equisift.sources import snapshot as SN
from equisift.sources.storage import files_mark, is_complete, work_path
from equisift.sources.tables import COMPANY_TABLES, Database, read_table, table_path

FUNNEL_STAGES = ["nse_rows", "bse_rows", "available_companies", "universe", "priced", "high_sharpe", "undervalued"]
SCREEN_COLUMNS = SN.CANDIDATE_COLUMNS + ["ord"]


INPUTS = ["nse_listings", "bse_listings", "companies", "price_bars", "factor_returns", "valuation_inputs", "key_metrics",
          "annual_profit_loss"]


class OtherInputs(RuntimeError):
    """A run folder holds stages of other input files or parameters."""


def run_key(spark: SparkSession, root: str, cfg: ScreenConfig, inputs=tuple(INPUTS), more=()) -> str:
    """Names a screen by the state of its input files, ``more`` folders included, and its
    parameters, so that a changed table or parameter gives another."""
    mark = files_mark(spark, [*(table_path(root, name) for name in inputs), *more])
    return hashlib.sha1(f"{mark}|{cfg!r}".encode()).hexdigest()[:16]


def published_path(spark: SparkSession, key: str) -> str:
    """Where the screen named ``key`` publishes its snapshot for readers in any application."""
    return work_path(spark, "published", key)


def published_snapshot(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> str:
    """Folder of the snapshot published from the tables as they are.  Only if there is none
    yet does the screen run."""
    path = published_path(spark, run_key(spark, root, cfg))
    if not is_complete(spark, path):
        ScreenRun(spark, root, cfg).run()
    return path


class ScreenRun:
    """One monthly screen over the tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, run_dir: str | None = None,
                 companies: DataFrame | None = None, listings: DataFrame | None = None, database: Database | None = None,
                 pe_model: str | None = None):
        """``companies`` and ``listings`` replace the stored tables when given; ``listings``
        is the output of :func:`equisift.operators.universe.ingest_listings` or, from the
        exchanges' own files, ``published_listings``.  ``database`` holds the company tables
        when they are not stored in ``root``.  ``pe_model`` is the folder of a saved model that
        values the stocks in place of one trained by this run."""
        self.spark = spark
        self.root = root
        self.cfg = cfg
        overridden = companies is not None or listings is not None or database is not None or pe_model is not None
        self.database = database
        self.pe_model = pe_model
        self._model: V.PEModel | None = None
        key = run_key(spark, root, cfg, [n for n in INPUTS if not (database and n in COMPANY_TABLES)], [pe_model] if pe_model else [])
        self.published = None if overridden or run_dir else published_path(spark, key)
        # Views in one application share a screen.  A later one may run other code, so it goes
        # on from finished stages only where ``run_dir`` says so.  Replaced inputs share nothing.
        shared = work_path(spark, "screen", spark.sparkContext.applicationId, key)
        self.run_dir = run_dir or (work_path(spark, "screen", unique=True) if overridden else shared)
        if run_dir:
            made_from = self.stage("inputs", lambda: spark.createDataFrame([(key,)], "key string")).first()[0]
            if made_from != key:
                raise OtherInputs(f"{run_dir} holds stages of other input files or parameters")
        self._companies = companies
        self._listings = listings

    # -- plumbing -------------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def stage(self, name: str, build) -> DataFrame:
        """Write ``build()`` once; later calls (and reruns) read the stored result."""
        p = self.path(name)
        if not is_complete(self.spark, p):
            build().write.mode("overwrite").parquet(p)
        return self.spark.read.parquet(p)

    def table(self, name: str) -> DataFrame:
        if self.database and name in COMPANY_TABLES:
            return read_table(self.spark, self.database.url, name, fmt=self.database.fmt, options=self.database.options)
        return I.table(self.spark, self.root, name)

    def companies(self) -> DataFrame:
        return self._companies if self._companies is not None else self.table("companies")

    # -- stages ---------------------------------------------------------------------------
    def listings(self) -> DataFrame:
        if self._listings is not None:
            return self.stage("listings", lambda: self._listings)
        return self.stage("listings", lambda: I.listings(self.spark, self.root))

    def universe(self) -> DataFrame:
        return self.stage("universe", lambda: U.build_universe(self.companies(), self.listings(), self.cfg.limit))

    def daily(self) -> DataFrame:
        return self.stage("daily", lambda: I.universe_daily(self.spark, self.root, self.cfg, self.universe()))

    def weekly(self) -> DataFrame:
        """Weekly grid with padded returns: the table shared by fits and performance."""
        return self.stage("weekly", lambda: I.weekly_table(self.daily(), self.cfg))

    def series(self) -> DataFrame:
        return I.series_from_weekly(self.weekly(), self.cfg)

    def factors(self) -> DataFrame:
        """Stored factors in the look-back, or the fallback market factor when none exist."""
        def build():
            stored = FX.factor_window(self.table("factor_returns"), self.cfg.as_of, self.cfg.lookback_days)
            if not stored.isEmpty():
                return stored.select("week_end", *FACTORS).withColumn("factor_set", F.lit("stored"))
            fb = FX.fallback_factors(self.series(), self.cfg.risk_free, self.cfg.periods_per_year)
            return fb.select(
                "week_end", "mkt_rf", *[F.lit(None).cast("double").alias(f) for f in FACTORS[1:]],
                F.lit("fallback").alias("factor_set"),
            )

        return self.stage("factors", build)

    def factor_set(self) -> str:
        row = self.factors().select("factor_set").first()
        return row[0] if row else "stored"

    def fits(self) -> DataFrame:
        def build():
            used = list(self.cfg.factors) if self.factor_set() == "stored" else ["mkt_rf"]
            known = FACTORS if self.factor_set() == "stored" else used
            obs = FX.align_factors(self.series(), self.factors(), self.cfg.risk_free, self.cfg.periods_per_year, known)
            fits = FX.factor_model_fits(obs, used, self.cfg.risk_free, self.cfg.periods_per_year)
            return FX.with_unfitted(fits, self.series()).withColumn("factor_set", F.lit(self.factor_set()))

        return self.stage("fits", build)

    def high_sharpe(self) -> DataFrame:
        return FX.sharpe_filter(self.universe(), self.fits(), self.cfg.min_sharpe)

    def model(self) -> V.PEModel | None:
        """The given P/E model, or this run's own: trained and saved once, loaded when resuming.
        None if there is nothing to train on."""
        if self._model is None:
            p = self.pe_model or self.path("pe_model")
            if self.pe_model or is_complete(self.spark, f"{p}/medians"):
                self._model = V.load_pe_model(self.spark, p)
            elif not V.training_rows(self.table("valuation_inputs")).isEmpty():
                self._model = V.train_pe_model(self.table("valuation_inputs"), self.cfg.pe_features, self.cfg.forest)
                V.save_pe_model(self._model, p)
        return self._model

    def valuations(self) -> DataFrame:
        return self.stage("valuations", lambda: V.pe_valuation(self.model(), self.table("valuation_inputs")))

    def fundamentals(self) -> DataFrame:
        return self.stage(
            "fundamentals",
            lambda: FU.fundamentals_enrichment(self.table("key_metrics"), self.table("annual_profit_loss"), self.cfg.fundamentals_years),
        )

    def performance(self) -> DataFrame:
        weekly = self.weekly().where(F.col("close").isNotNull()).select("ticker", "week_end", "close")
        return P.price_performance(weekly, self.cfg.perf_weeks)

    def enriched(self, stocks: DataFrame) -> DataFrame:
        """Attach market cap, CAGR, margin (by symbol) and price performance (by ticker)."""
        return stocks.join(self.fundamentals(), "symbol", "left").join(self.performance(), "ticker", "left")

    def candidates(self) -> DataFrame:
        def build():
            valued = V.undervalued_filter(self.valuations(), self.cfg.min_upside).join(
                self.valuations().select("ticker", "sector", "industry"), "ticker"
            )
            stocks = self.high_sharpe().join(valued, "ticker")
            return self.enriched(stocks).select(*SCREEN_COLUMNS)

        return self.stage("candidates", build)

    def snapshot(self, run_ts=None) -> str:
        """Write the snapshot document once; returns its folder.  Only a screen of the stored
        tables alone publishes it for other applications."""
        p = self.published or self.path("snapshot")
        if not is_complete(self.spark, p):
            SN.write_snapshot(self.candidates(), p, run_ts or dt.datetime.now())
        return p

    def funnel(self) -> DataFrame:
        def build():
            counts = {
                "nse_rows": self.table("nse_listings"),
                "bse_rows": self.table("bse_listings"),
                "available_companies": U.available_companies(self.companies()),
                "universe": self.universe(),
                "priced": self.universe().join(self.series().select("ticker").distinct(), "ticker", "left_semi"),
                "high_sharpe": self.high_sharpe(),
                "undervalued": self.candidates(),
            }
            parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(s).alias("stage"), "n") for s, df in counts.items()]
            out = parts[0]
            for part in parts[1:]:
                out = out.unionByName(part)
            return out.select("stage", F.col("n").cast("long").alias("n"))

        return self.stage("funnel", build)

    def run(self, run_ts=None) -> DataFrame:
        """Run every stage: candidates, snapshot and funnel counts."""
        out = self.candidates()
        self.snapshot(run_ts)
        self.funnel()
        return out


def explain_screen(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """For every company of the database, the stage at which the screen dropped it, or
    'valued', and then whether it is undervalued."""
    run = ScreenRun(spark, root, cfg)
    companies = run.companies().select("company_id", F.nullif(to_symbol("ticker"), F.lit("")).alias("symbol"), "data_available")
    resolved = U.resolve_exchange(U.available_companies(run.companies()), run.listings())
    latest = F.max("ord").over(Window.partitionBy("isin"))
    resolved = resolved.select(F.col("ord").alias("company_id"), "isin", "ticker", (latest > F.col("ord")).alias("superseded"))
    priced = run.daily().select("ticker").distinct().withColumn("priced", F.lit(True))
    fits = run.fits().select("ticker", F.lit(True).alias("fitted"), "expected_sharpe")
    valued = run.valuations().where("current_price > 0").select("ticker", F.col("upside_downside_pct").alias("upside"))

    known = lambda c: F.coalesce(c, F.lit(False))
    sharpe = F.nanvl("expected_sharpe", F.lit(None).cast("double"))
    outcome = (
        F.when(F.col("symbol").isNull(), "no_code")
        .when(~known(F.col("data_available") == 1), "not_available")
        .when(F.col("superseded"), "superseded")
        .when(F.col("priced").isNull(), "no_prices")
        .when(F.col("fitted").isNull(), "short_history")
        .when(sharpe.isNull(), "no_fit")
        .when(~(sharpe > cfg.min_sharpe), "low_sharpe")
        .when(F.col("has_value").isNull(), "no_valuation")
        .otherwise("valued")
    )
    joined = companies.join(resolved, "company_id", "left").join(priced, "ticker", "left").join(fits, "ticker", "left").join(
        valued.withColumn("has_value", F.lit(True)), "ticker", "left").withColumn("outcome", outcome)
    return joined.select(
        "company_id", "symbol", "isin", "ticker", "outcome",
        F.when(F.col("outcome").isin("low_sharpe", "no_valuation", "valued"), F.col("expected_sharpe")).alias("expected_sharpe"),
        F.when(F.col("outcome") == "valued", known(~F.isnan("upside") & (F.col("upside") > cfg.min_upside))).alias("undervalued"),
    )


def monthly_screen(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, run_dir: str | None = None,
                   pe_model: str | None = None) -> DataFrame:
    """Run the screen and return its candidates (18 fields plus ord)."""
    return ScreenRun(spark, root, cfg, run_dir, pe_model=pe_model).run()
