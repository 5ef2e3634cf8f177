"""Screen, snapshot, exclusion and dashboard jobs.

The dashboard views read a published snapshot, exactly as a report reader would: the one in
the folder ``snapshot``, or else the one that the monthly screen published from the tables as
they are.  Only if there is none does the screen run first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisift.config import DEFAULT, ScreenConfig, as_date
from equisift.operators import exclusions as EX
from equisift.operators import report as R
from equisift.plans import inputs as I
from equisift.plans.screen import ScreenRun, published_snapshot
from equisift.plans.valuation_jobs import pe_valuation
from equisift.sources import snapshot as SN
from equisift.sources.storage import work_path
from equisift.streaming import watch
from equisift.streaming.bars import stream_price_bars
from equisift.streaming.edits import ExclusionStore, stream_exclusion_edits
from equisift.streaming.silence import stream_silent_tickers


def _screen(spark, root, cfg=DEFAULT) -> ScreenRun:
    run = ScreenRun(spark, root, cfg)
    run.run()
    return run


def monthly_screen(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, run_dir: str | None = None,
                   pe_model: str | None = None) -> DataFrame:
    """Candidates of the screen at ``cfg.as_of``: 18 fields plus ord.  A saved ``pe_model``, such
    as :func:`equisift.plans.valuation_jobs.tune_pe_model` leaves, values the stocks if given."""
    return ScreenRun(spark, root, cfg, run_dir, pe_model=pe_model).run()


def funnel_counts(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    return _screen(spark, root, cfg).funnel()


def enrich_candidates(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Sharpe survivors with market cap, CAGR, margin and price performance."""
    run = ScreenRun(spark, root, cfg)
    return run.enriched(run.high_sharpe()).select(
        "isin", "ticker", "symbol", "expected_sharpe", "expected_return",
        "market_cap_cr", "revenue_cagr_3yr", "npm_avg_3yr", "price_perf_3yr",
    )


def write_snapshot(spark: SparkSession, root: str, run_ts=None, path: str | None = None, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Publish the screen's candidates to ``path``, stamped with ``run_ts`` (now by default), and
    return (last_updated, document)."""
    run = ScreenRun(spark, root, cfg)
    path = path or work_path(spark, "snapshot", unique=True)
    SN.write_snapshot(run.candidates(), path, run_ts or dt.datetime.now())
    return SN.read_document(spark, path)


def _snapshot_rows(spark, root, cfg=DEFAULT, snapshot=None) -> DataFrame:
    return SN.read_snapshot(spark, snapshot or published_snapshot(spark, root, cfg))


def read_snapshot(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, snapshot: str | None = None) -> DataFrame:
    return _snapshot_rows(spark, root, cfg, snapshot)


def exclusion_list_maintenance(spark: SparkSession, root: str, at=None, store: str | None = None) -> DataFrame:
    """Apply the edit log to the exclusion store at ``store`` (a fresh folder by default) and
    return the set, as of the edit time ``at`` if given.  Edits that the store has already
    are passed over."""
    s = ExclusionStore(spark, store or work_path(spark, "exclusions", unique=True))
    s.ingest(I.table(spark, root, "exclusion_edits"))
    return s.exclusions(at)


def default_split_time(edits: DataFrame):
    """The median edit time: a split point that leaves edits on both sides."""
    return edits.select(
        F.timestamp_seconds(F.percentile_approx(F.unix_seconds("edited_at"), 0.5, 10000)).alias("t")
    ).first()["t"]


def update_exclusions(spark: SparkSession, root: str, before=None, at=None, reset: bool = False,
                      target: str | None = None) -> DataFrame:
    """Apply the edits in ``(before, at]`` to the stored set as of ``before`` and store
    the new set at ``target``."""
    edits = I.table(spark, root, "exclusion_edits")
    before = before if before is not None else default_split_time(edits)
    prior_path = work_path(spark, "exclusions", unique=True)
    EX.exclusion_set(edits, before).write.mode("overwrite").parquet(prior_path)
    new = EX.update_exclusions(edits, before, at, reset, prior=spark.read.parquet(prior_path))
    target = target or work_path(spark, "exclusions", unique=True)
    new.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _view(spark, root, cfg=DEFAULT, at=None, snapshot=None) -> DataFrame:
    rows = _snapshot_rows(spark, root, cfg, snapshot)
    return R.exclude_symbols(rows, EX.exclusion_set(I.table(spark, root, "exclusion_edits"), at))


def exclude_symbols(spark: SparkSession, root: str, at=None, cfg: ScreenConfig = DEFAULT, snapshot: str | None = None) -> DataFrame:
    return _view(spark, root, cfg, at, snapshot).select(*SN.CANDIDATE_COLUMNS)


def sector_filter(spark: SparkSession, root: str, sector: str = R.ALL_SECTORS, cfg: ScreenConfig = DEFAULT, snapshot: str | None = None) -> DataFrame:
    return R.sector_filter(_snapshot_rows(spark, root, cfg, snapshot), sector).select(*SN.CANDIDATE_COLUMNS)


def candidate_table(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, snapshot: str | None = None) -> DataFrame:
    return R.candidate_table(_snapshot_rows(spark, root, cfg, snapshot))


def candidate_report(spark: SparkSession, root: str, sector: str = R.ALL_SECTORS, cfg: ScreenConfig = DEFAULT,
                     snapshot: str | None = None, exclusions: str | None = None) -> DataFrame:
    """The dashboard's table without the excluded symbols: those of the exclusion store
    ``exclusions``, or else of the stored edit log."""
    excluded = ExclusionStore(spark, exclusions).exclusions() if exclusions else EX.exclusion_set(I.table(spark, root, "exclusion_edits"))
    return R.candidate_report(_snapshot_rows(spark, root, cfg, snapshot), excluded, sector)


def rank_by_upside(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, snapshot: str | None = None) -> DataFrame:
    return R.rank_by_upside(_snapshot_rows(spark, root, cfg, snapshot)).select("symbol", "valuation_upside_pct", "rank")


def top_undervalued(spark: SparkSession, root: str, sector: str = R.ALL_SECTORS, k: int = 15, cfg: ScreenConfig = DEFAULT, snapshot: str | None = None) -> DataFrame:
    return R.top_undervalued(R.sector_filter(_view(spark, root, cfg, snapshot=snapshot), sector), k)


def summary_kpis(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, snapshot: str | None = None) -> DataFrame:
    snapshot = snapshot or published_snapshot(spark, root, cfg)
    return R.summary_kpis(_view(spark, root, cfg, snapshot=snapshot), SN.snapshot_time(spark, snapshot))


def sector_options(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, snapshot: str | None = None) -> DataFrame:
    return R.sector_options(_view(spark, root, cfg, snapshot=snapshot))


def risk_return_points(spark: SparkSession, root: str, sector: str = R.ALL_SECTORS, cfg: ScreenConfig = DEFAULT, snapshot: str | None = None) -> DataFrame:
    return R.risk_return_points(R.sector_filter(_view(spark, root, cfg, snapshot=snapshot), sector))


def _month_before(d: dt.date) -> dt.date:
    return dt.date(d.year - 1, 12, 1) if d.month == 1 else dt.date(d.year, d.month - 1, 1)


def snapshot_changes(spark: SparkSession, root: str, cfg: ScreenConfig = DEFAULT, earlier_as_of=None) -> DataFrame:
    """Compare the snapshot at ``cfg.as_of`` with the one a month earlier."""
    earlier_cfg = cfg.with_(as_of=as_date(earlier_as_of) if earlier_as_of else _month_before(as_date(cfg.as_of)))
    return R.snapshot_changes(_snapshot_rows(spark, root, earlier_cfg), _snapshot_rows(spark, root, cfg))


def stream_daily_closes(spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the stored price-bar deliveries into a daily-close store and return it."""
    base = work_path(spark, "bar_stream", unique=True)
    s = stream_price_bars(
        spark, f"{root.rstrip('/')}/price_bars[.]parquet", store or f"{base}/store", checkpoint or f"{base}/checkpoint", weekly=False
    )
    return s.daily()


def stream_weekly_close(spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    base = work_path(spark, "bar_stream", unique=True)
    s = stream_price_bars(spark, f"{root.rstrip('/')}/price_bars[.]parquet", store or f"{base}/store", checkpoint or f"{base}/checkpoint")
    return s.weekly()


def stream_upside_watch(spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Upside of every valued stock at its latest streamed close, and since when it has been
    undervalued.  The fair prices are worked out once, before the stream starts."""
    base = work_path(spark, "upside_watch", unique=True)
    pe_valuation(spark, root).select("ticker", "fair_price").write.parquet(f"{base}/fair")
    return watch.stream_upside_watch(spark, f"{root.rstrip('/')}/price_bars[.]parquet", spark.read.parquet(f"{base}/fair"),
                                     store or f"{base}/store", checkpoint or f"{base}/checkpoint")


def silent_tickers(spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None, more_than: int = 14) -> DataFrame:
    """Every silence of the streamed price feed: tickers that delivered no bar for more than so many
    days."""
    base = work_path(spark, "silences", unique=True)
    return stream_silent_tickers(spark, f"{root.rstrip('/')}/price_bars[.]parquet", store or f"{base}/store", checkpoint or f"{base}/checkpoint", more_than)


def stream_exclusions(spark: SparkSession, root: str, store: str | None = None, checkpoint: str | None = None) -> DataFrame:
    base = work_path(spark, "edit_stream", unique=True)
    s = stream_exclusion_edits(
        spark, f"{root.rstrip('/')}/exclusion_edits[.]parquet", store or f"{base}/store", checkpoint or f"{base}/checkpoint"
    )
    return s.exclusions()
