"""Exchange listings and the screening universe.

Row order carries meaning in the published lists (a later line is the current one) and in
the company database (company order is universe order).  DataFrames have no order, so
every table carries an explicit position (``line_no``, ``company_id``) and "first" or "last"
is always ``min``/``max_by`` over it, never ``first()`` or ``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisift.functions.text import non_empty, strip_all, to_symbol

UNIVERSE_COLUMNS = ["isin", "ticker", "symbol", "name", "exchange", "ord"]

# Exchange tags, ticker suffixes and lookup priority (NSE first).
EXCHANGES = {"NSE": {"suffix": ".NS", "priority": 1}, "BSE": {"suffix": ".BO", "priority": 2}}

# Column names of the stored listing tables, mapped to symbol / isin / name.
STORED_COLUMNS = {
    "NSE": {"symbol": "ticker", "isin": "isin", "name": "name_of_company"},
    "BSE": {"symbol": "tckr_symb", "isin": "isin", "name": "fin_instrm_nm"},
}

# Header names of the files as the exchanges publish them.
PUBLISHED_HEADERS = {
    "NSE": {"symbol": "Ticker", "isin": "ISIN", "name": "NAME OF COMPANY"},
    "BSE": {"symbol": "TckrSymb", "isin": "ISIN", "name": "FinInstrmNm"},
}


class EmptyUniverse(RuntimeError):
    """No stock could be placed in the universe."""


def scan_listing(raw: DataFrame, exchange: str, column_map: dict | None = None) -> DataFrame:
    """Project one raw listing to (exchange, line_no, symbol, isin, name) by column name.

    A column missing from the file reads as '' (a missing position as null), and columns
    that are not used may be of any kind.  Values are not cleaned here.
    """
    cmap = column_map or STORED_COLUMNS[exchange]

    def pick(field):
        src = cmap[field]
        return F.col(f"`{src}`").cast("string") if src in raw.columns else F.lit("")

    return raw.select(
        F.lit(exchange).alias("exchange"),
        (F.col("line_no") if "line_no" in raw.columns else F.lit(None)).cast("long").alias("line_no"),
        pick("symbol").alias("symbol"),
        pick("isin").alias("isin"),
        pick("name").alias("name"),
    )


def read_listing_csv(spark, path: str, exchange: str, headers: dict | None = None) -> DataFrame:
    """Read a published listing file by header name, every field as text.

    Columns are found by name, never by position.  ``line_no`` is the row's place in the
    file, from 1.  Values may hold commas, quotes and line breaks, so a file is read by one
    task; an exchange's list is small.  A header missing from the file reads as '' and a
    missing file gives no rows.
    """
    from equisift.sources.storage import path_exists

    if not path_exists(spark, path):
        return scan_listing(spark.createDataFrame([], "line_no bigint"), exchange, {"symbol": "", "isin": "", "name": ""})
    raw = spark.read.options(header=True, inferSchema=False, multiLine=True, quote='"', escape='"', mode="PERMISSIVE").csv(path)
    raw = raw.withColumn("line_no", F.monotonically_increasing_id() + 1)
    return scan_listing(raw, exchange, headers or PUBLISHED_HEADERS[exchange])


def published_listings(spark, nse_path: str, bse_path: str) -> DataFrame:
    """Current listings from the two files as the exchanges publish them, in the form of
    :func:`ingest_listings`; ``ord`` is the place in the file and a blank name is null."""
    raw = read_listing_csv(spark, nse_path, "NSE").unionByName(read_listing_csv(spark, bse_path, "BSE"))
    found = dedupe_symbol(valid_listings(normalize_listings(raw))).withColumn("name", F.nullif("name", F.lit("")))
    return found.select("exchange", "symbol", "isin", "ticker", "name", "ord")


def listing_scan(nse_raw: DataFrame, bse_raw: DataFrame) -> DataFrame:
    """Both exchange lists as one raw listing table."""
    return scan_listing(nse_raw, "NSE").unionByName(scan_listing(bse_raw, "BSE"))


def normalize_listings(raw: DataFrame) -> DataFrame:
    """Strip all three fields, upper-case only the symbol, add the exchange ticker."""
    suffix = F.when(F.col("exchange") == "NSE", F.lit(EXCHANGES["NSE"]["suffix"])).otherwise(
        F.lit(EXCHANGES["BSE"]["suffix"])
    )
    symbol = to_symbol("symbol")
    return raw.select(
        "exchange",
        "line_no",
        symbol.alias("symbol"),
        strip_all("isin").alias("isin"),
        strip_all("name").alias("name"),
        F.concat(symbol, suffix).alias("ticker"),
    )


def _is_valid() -> "F.Column":
    return non_empty("symbol") & non_empty("isin")


def valid_listings(listings: DataFrame) -> DataFrame:
    """Drop rows with a missing or empty symbol or ISIN (before deduplication)."""
    return listings.where(_is_valid())


def listing_drop_counts(listings: DataFrame) -> DataFrame:
    """Rows dropped by :func:`valid_listings`, per exchange and reason."""
    reason = (
        F.when(~non_empty("symbol") & ~non_empty("isin"), "no_symbol_no_isin")
        .when(~non_empty("symbol"), "no_symbol")
        .when(~non_empty("isin"), "no_isin")
    )
    return (
        listings.where(~_is_valid())
        .groupBy("exchange", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def dedupe_symbol(valid: DataFrame) -> DataFrame:
    """One row per (exchange, symbol): the last line's values at the first line's position."""
    # line_no is unique within a list, so per-column max_by reads one row.
    last = [F.max_by(F.col(c), F.col("line_no")).alias(c) for c in ("isin", "ticker", "name")]
    return (
        valid.groupBy("exchange", "symbol")
        .agg(*last, F.min("line_no").alias("ord"))
        .select("exchange", "symbol", "isin", "ticker", "name", "ord")
    )


def ingest_listings(nse_raw: DataFrame, bse_raw: DataFrame) -> DataFrame:
    """Scan, normalise, validate and deduplicate both lists."""
    return dedupe_symbol(valid_listings(normalize_listings(listing_scan(nse_raw, bse_raw))))


def combine_listings(listings: DataFrame) -> DataFrame:
    """Both exchanges as one lookup space, NSE first (priority 1)."""
    priority = F.when(F.col("exchange") == "NSE", F.lit(1)).otherwise(F.lit(2))
    return listings.withColumn("priority", priority.cast("int"))


def available_companies(companies: DataFrame) -> DataFrame:
    """Companies with fundamentals (data_available = 1) and a non-empty normalised code."""
    symbol = to_symbol("ticker")
    return (
        companies.where(F.col("data_available") == 1)
        .select(F.col("company_id").cast("long").alias("ord"), symbol.alias("symbol"))
        .where(non_empty("symbol"))
    )


def resolve_exchange(available: DataFrame, listings: DataFrame) -> DataFrame:
    """Each company's NSE listing, else its BSE listing, else a default NSE record.

    ``listings`` is the output of :func:`ingest_listings`.  The per-symbol choice is a
    ``min_by`` over exchange priority, so the lookup side has one row per symbol and the
    join never multiplies companies.
    """
    # A symbol has at most one listing per exchange, so priority is unique within it.
    best = (
        combine_listings(listings)
        .groupBy("symbol")
        .agg(*[F.min_by(F.col(c), F.col("priority")).alias(f"l_{c}") for c in ("isin", "ticker", "name", "exchange")])
    )
    sym = F.col("symbol")
    matched = F.col("l_exchange").isNotNull()
    return available.join(best, "symbol", "left").select(
        F.coalesce(F.col("l_isin"), sym).alias("isin"),
        F.coalesce(F.col("l_ticker"), F.concat(sym, F.lit(EXCHANGES["NSE"]["suffix"]))).alias("ticker"),
        sym.alias("symbol"),
        F.when(matched, F.col("l_name")).otherwise(sym).alias("name"),
        F.coalesce(F.col("l_exchange"), F.lit("NSE")).alias("exchange"),
        "ord",
    )


def dedupe_isin(resolved: DataFrame) -> DataFrame:
    """One row per ISIN: values of the latest company, position of the earliest."""
    # ord (the company id) is unique, so per-column max_by reads one company's row.
    last = [F.max_by(F.col(c), F.col("ord")).alias(c) for c in ("ticker", "symbol", "name", "exchange")]
    return (
        resolved.groupBy("isin")
        .agg(*last, F.min("ord").alias("_first"))
        .select("isin", "ticker", "symbol", "name", "exchange", F.col("_first").alias("ord"))
    )


def universe_fallback(listings: DataFrame) -> DataFrame:
    """Every NSE listing, one per symbol; BSE rows never enter and ISINs may repeat."""
    return listings.where(F.col("exchange") == "NSE").select(*UNIVERSE_COLUMNS)


def limit_universe(universe: DataFrame, n: int | None) -> DataFrame:
    """Keep the ``n`` stocks of smallest ord (all when ``n`` is None)."""
    if n is None:
        return universe
    return universe.orderBy("ord").limit(int(n))


def build_universe(companies: DataFrame, listings: DataFrame, limit: int | None = None) -> DataFrame:
    """Available companies resolved to a listing, one row per ISIN, in company order.

    With no available company, the universe is the NSE list (:func:`universe_fallback`).
    An empty universe raises :class:`EmptyUniverse`.
    """
    available = available_companies(companies)
    if available.isEmpty():
        universe = universe_fallback(listings)
    else:
        universe = dedupe_isin(resolve_exchange(available, listings))
    universe = limit_universe(universe, limit)
    if universe.isEmpty():
        raise EmptyUniverse("no stock could be placed in the universe")
    return universe


def listing_conflicts(listings: DataFrame) -> DataFrame:
    """ISINs that two or more different symbols claim across both lists."""
    return (
        listings.groupBy("isin")
        .agg(
            F.array_sort(F.collect_set("symbol")).alias("symbols"),
            F.array_sort(F.collect_set("exchange")).alias("exchanges"),
        )
        .withColumn("n_symbols", F.size("symbols").cast("long"))
        .where(F.col("n_symbols") >= 2)
        .select("isin", "n_symbols", "symbols", "exchanges")
    )


def _trigrams(listings: DataFrame) -> DataFrame:
    """Listings whose names have three characters, with the ``grams``: the name's different runs of
    three, in lower case and with single spaces."""
    name = F.regexp_replace(F.lower(strip_all("name")), r"(?U)\s+", " ")
    return listings.withColumn("_name", name).where(F.length("_name") >= 3).select(
        "ticker", "symbol", "isin", F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("_name") - 2), lambda i: F.substring("_name", i, F.lit(3)))).alias("grams"))


def listing_name_matches(listings: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Companies on both exchanges under different ISINs, by the likeness of their names: the share of
    runs of three characters that both names have.

    Two names that are alike enough share one of their rarest runs: all but so many of a name's
    would otherwise be missing in the other.  So only names that meet at a rare run are
    compared, and endings such as "limited" bring nobody together.
    """
    named = _trigrams(listings.where("exchange = 'NSE'")).withColumn("exchange", F.lit("NSE")).unionByName(
        _trigrams(listings.where("exchange = 'BSE'")).withColumn("exchange", F.lit("BSE")))
    grams = named.select("exchange", "ticker", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    often = grams.groupBy("gram").agg(F.count("*").alias("often"))
    # Rarest first; as many as can't all be missing in a name that is alike enough.
    needed = F.ceil(min_similarity * F.col("n") - 1e-9)
    rare = grams.join(often, "gram").groupBy("exchange", "ticker").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("often", "gram"))).alias("g")).select(
        "exchange", "ticker", "n", F.explode(F.slice("g", F.lit(1), F.greatest(F.col("n") - needed + 1, F.lit(1)).cast("int"))).alias("g")).select("exchange", "ticker", "n", "g.gram")
    side = lambda exchange, prefix: rare.where(F.col("exchange") == exchange).select("gram", F.col("ticker").alias(f"{prefix}_ticker"), F.col("n").alias(f"{prefix}_n"))
    alike = F.least("nse_n", "bse_n") >= min_similarity * F.greatest("nse_n", "bse_n") - 1e-9
    pairs = side("NSE", "nse").join(side("BSE", "bse"), "gram").where(alike).select("nse_ticker", "bse_ticker").distinct()
    whole = lambda exchange, prefix: named.where(F.col("exchange") == exchange).select(*(F.col(c).alias(f"{prefix}_{c}") for c in ("ticker", "symbol", "isin", "grams")))
    both = F.size(F.array_intersect("nse_grams", "bse_grams"))
    return pairs.join(whole("NSE", "nse"), "nse_ticker").join(whole("BSE", "bse"), "bse_ticker").where("nse_isin != bse_isin").withColumn(
        "similarity", both / (F.size("nse_grams") + F.size("bse_grams") - both)).where(F.col("similarity") >= min_similarity).select(
        "nse_ticker", "bse_ticker", "nse_isin", "bse_isin", "similarity", (F.col("nse_symbol") == F.col("bse_symbol")).alias("same_symbol"))
