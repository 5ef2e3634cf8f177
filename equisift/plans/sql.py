"""DuckDB SQL stating what the deterministic jobs return, over the stored tables
registered as views under their own names.  The tests run each job and its SQL on the same
tables and compare the rows; the SQL is written independently of the Spark plans (plain
windows and GROUP BYs), so it checks the semantics rather than repeating the code."""

# Unicode white space at either end (the White_Space property), for trimming codes.
_EDGE_SPACE = r"^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$"
MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
AS_OF = "DATE '2027-01-01'"
LOOKBACK_DAYS = 3650


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '{_EDGE_SPACE}', '', 'g')"


def _period(x: str) -> str:
    mon = f"list_position({MONTHS}, lower(left({x}, 3)))"
    return (
        f"CASE WHEN regexp_matches({x}, '^[A-Za-z]{{3}}[\\s\\pZ\\x{{85}}\\x{{0B}}]+[0-9]{{4}}$') AND {mon} > 0 "
        f"AND CAST(right({x}, 4) AS INTEGER) >= 1 THEN make_date(CAST(right({x}, 4) AS INTEGER), {mon}, 1) "
        f"WHEN regexp_matches({x}, '^[0-9]{{4}}$') AND CAST({x} AS INTEGER) >= 1 THEN make_date(CAST({x} AS INTEGER), 1, 1) END"
    )


def _week_end(d: str) -> str:
    return f"CAST({d} + CAST((5 - dayofweek({d}) + 7) % 7 AS INTEGER) AS DATE)"


_RAW_LISTINGS = """raw AS (
  SELECT 'NSE' AS exchange, line_no, ticker AS symbol, isin, name_of_company AS name FROM nse_listings
  UNION ALL
  SELECT 'BSE' AS exchange, line_no, tckr_symb AS symbol, isin, fin_instrm_nm AS name FROM bse_listings)"""

_NORM_LISTINGS = f"""norm AS (
  SELECT exchange, line_no, upper({_strip('symbol')}) AS symbol, {_strip('isin')} AS isin, {_strip('name')} AS name,
         upper({_strip('symbol')}) || CASE exchange WHEN 'NSE' THEN '.NS' ELSE '.BO' END AS ticker
  FROM raw)"""

_VALID_LISTINGS = """valid AS (
  SELECT * FROM norm WHERE symbol IS NOT NULL AND length(symbol) > 0 AND isin IS NOT NULL AND length(isin) > 0)"""

_LISTINGS = """listings AS (
  SELECT exchange, symbol, arg_max(isin, line_no) AS isin, arg_max(ticker, line_no) AS ticker,
         arg_max_null(name, line_no) AS name, min(line_no) AS ord
  FROM valid GROUP BY exchange, symbol)"""

_LISTING_CTES = ",\n".join([_RAW_LISTINGS, _NORM_LISTINGS, _VALID_LISTINGS, _LISTINGS])

_AVAILABLE = f"""avail AS (
  SELECT company_id AS ord, upper({_strip('ticker')}) AS symbol FROM companies
  WHERE data_available = 1 AND ticker IS NOT NULL AND length(upper({_strip('ticker')})) > 0)"""

_RESOLVED = """best AS (
  SELECT symbol, arg_min(isin, pr) AS isin, arg_min(ticker, pr) AS ticker, arg_min_null(name, pr) AS name,
         arg_min(exchange, pr) AS exchange
  FROM (SELECT *, CASE exchange WHEN 'NSE' THEN 1 ELSE 2 END AS pr FROM listings) GROUP BY symbol),
resolved AS (
  SELECT coalesce(b.isin, a.symbol) AS isin, coalesce(b.ticker, a.symbol || '.NS') AS ticker, a.symbol AS symbol,
         CASE WHEN b.symbol IS NULL THEN a.symbol ELSE b.name END AS name, coalesce(b.exchange, 'NSE') AS exchange,
         a.ord AS ord
  FROM avail a LEFT JOIN best b ON a.symbol = b.symbol)"""

_UNIVERSE = """deduped AS (
  SELECT isin, arg_max(ticker, ord) AS ticker, arg_max(symbol, ord) AS symbol, arg_max_null(name, ord) AS name,
         arg_max(exchange, ord) AS exchange, min(ord) AS ord
  FROM resolved GROUP BY isin),
universe AS (
  SELECT isin, ticker, symbol, name, exchange, ord FROM deduped
  UNION ALL
  SELECT isin, ticker, symbol, name, exchange, ord FROM listings
  WHERE exchange = 'NSE' AND NOT EXISTS (SELECT 1 FROM avail))"""

_UNIVERSE_CTES = ",\n".join([_LISTING_CTES, _AVAILABLE, _RESOLVED, _UNIVERSE])

_DAILY = """wins AS (
  SELECT ticker, bar_time, arg_max_null(close, fetched_at) AS close FROM price_bars GROUP BY ticker, bar_time),
daily AS (
  SELECT ticker, CAST(bar_time AS DATE) AS trade_date, arg_max(close, bar_time) AS close
  FROM wins WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY 1, 2)"""

_LOOKBACK = f"trade_date >= {AS_OF} - {LOOKBACK_DAYS} AND trade_date < {AS_OF}"

_UNIVERSE_DAILY = f"""udaily AS (
  SELECT * FROM daily WHERE {_LOOKBACK} AND ticker IN (SELECT ticker FROM universe))"""

_HISTORY = """hist AS (
  SELECT * FROM udaily WHERE ticker IN (SELECT ticker FROM udaily GROUP BY ticker HAVING count(*) > 10))"""


def _weekly(src: str, name: str = "weekly") -> str:
    return f"""{name} AS (
  SELECT ticker, {_week_end('trade_date')} AS week_end, arg_max(close, trade_date) AS close FROM {src} GROUP BY 1, 2)"""


def _grid(src: str, name: str = "grid") -> str:
    return f"""bounds AS (SELECT ticker, min(week_end) AS lo, max(week_end) AS hi FROM {src} GROUP BY ticker),
cal AS (
  SELECT ticker, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM bounds),
{name} AS (SELECT c.ticker, c.week_end, w.close FROM cal c LEFT JOIN {src} w ON w.ticker = c.ticker AND w.week_end = c.week_end)"""


_PADDED = """filled AS (
  SELECT ticker, week_end, close,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY week_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM grid),
rets AS (
  SELECT ticker, week_end, close,
         f / NULLIF(lag(f) OVER (PARTITION BY ticker ORDER BY week_end), 0) - 1 AS ret
  FROM filled)"""

_SERIES = """series AS (
  SELECT ticker, week_end, close, ret FROM rets
  WHERE ret IS NOT NULL AND ticker IN (SELECT ticker FROM rets WHERE ret IS NOT NULL GROUP BY ticker HAVING count(*) > 5))"""

_SERIES_CTES = ",\n".join([_UNIVERSE_CTES, _DAILY, _UNIVERSE_DAILY, _HISTORY, _weekly("hist"), _grid("weekly"), _PADDED, _SERIES])

_FACTORS = f"""fac AS (
  SELECT * FROM factor_returns
  WHERE week_end >= {AS_OF} - {LOOKBACK_DAYS} AND week_end < {AS_OF}
    AND mkt_rf IS NOT NULL AND smb IS NOT NULL AND hml IS NOT NULL AND rmw IS NOT NULL AND cma IS NOT NULL AND wml IS NOT NULL)"""

_VALID_ANNUAL = f"""scan AS (
  SELECT row_id, upper({_strip('ticker')}) AS symbol, year, sales, net_profit FROM annual_profit_loss
  WHERE NOT coalesce(year ILIKE '%TTM%', false)),
va AS (
  SELECT row_id, symbol, {_period('year')} AS period, sales, net_profit FROM scan),
valid_annual AS (SELECT * FROM va WHERE period IS NOT NULL AND sales IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY period DESC, row_id DESC) AS rn,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM valid_annual)"""

_TRAILING = """tail3 AS (
  SELECT symbol,
         CASE WHEN least(max(n) - 1, 3) >= 1
               AND max(CASE WHEN rn = 1 THEN sales END) > 0
               AND max(CASE WHEN rn = least(n - 1, 3) + 1 THEN sales END) > 0
              THEN 100 * (pow(max(CASE WHEN rn = 1 THEN sales END) / max(CASE WHEN rn = least(n - 1, 3) + 1 THEN sales END),
                              1.0 / least(max(n) - 1, 3)) - 1) END AS revenue_cagr_3yr,
         100 * avg(CASE WHEN rn <= 3 AND sales <> 0 AND net_profit IS NOT NULL THEN net_profit / sales END) AS npm_avg_3yr
  FROM ordered GROUP BY symbol)"""

_MARKET_CAP = f"""mc AS (
  SELECT upper({_strip('ticker')}) AS symbol,
         arg_min_null(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END, metric_id) AS market_cap_cr
  FROM key_metrics GROUP BY 1)"""

_EDITS = f"""e AS (
  SELECT edit_id, edited_at, lower({_strip('action')}) AS action, upper({_strip('symbol')}) AS symbol FROM exclusion_edits),
r AS (SELECT edited_at AS re, edit_id AS ri FROM e WHERE action = 'restore_all' ORDER BY edited_at DESC, edit_id DESC LIMIT 1),
kept AS (
  SELECT e.* FROM e LEFT JOIN r ON true
  WHERE e.action = 'delete' AND e.symbol IS NOT NULL AND length(e.symbol) > 0
    AND (r.re IS NULL OR e.edited_at > r.re OR (e.edited_at = r.re AND e.edit_id > r.ri)))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


LISTING_SCAN_SQL = _with(_RAW_LISTINGS) + "SELECT exchange, line_no, symbol, isin, name FROM raw"
NORMALIZE_LISTINGS_SQL = _with(_RAW_LISTINGS, _NORM_LISTINGS) + "SELECT exchange, line_no, symbol, isin, name, ticker FROM norm"
VALID_LISTINGS_SQL = _with(_RAW_LISTINGS, _NORM_LISTINGS, _VALID_LISTINGS) + "SELECT exchange, line_no, symbol, isin, name, ticker FROM valid"
INGEST_LISTINGS_SQL = _with(_LISTING_CTES) + "SELECT exchange, symbol, isin, ticker, name, ord FROM listings"
COMBINE_LISTINGS_SQL = _with(_LISTING_CTES) + (
    "SELECT exchange, symbol, isin, ticker, name, ord, CAST(CASE exchange WHEN 'NSE' THEN 1 ELSE 2 END AS INTEGER) AS priority FROM listings"
)
AVAILABLE_COMPANIES_SQL = _with(_AVAILABLE) + "SELECT ord, symbol FROM avail"
RESOLVE_EXCHANGE_SQL = _with(_LISTING_CTES, _AVAILABLE, _RESOLVED) + "SELECT isin, ticker, symbol, name, exchange, ord FROM resolved"
BUILD_UNIVERSE_SQL = _with(_UNIVERSE_CTES) + "SELECT isin, ticker, symbol, name, exchange, ord FROM universe"
DEDUPE_ISIN_SQL = _with(_LISTING_CTES, _AVAILABLE, _RESOLVED, _UNIVERSE) + "SELECT isin, ticker, symbol, name, exchange, ord FROM deduped"
LIMIT_UNIVERSE_SQL = BUILD_UNIVERSE_SQL + " ORDER BY ord LIMIT 10"
LISTING_DROP_COUNTS_SQL = _with(_RAW_LISTINGS, _NORM_LISTINGS) + """SELECT exchange,
       CASE WHEN (symbol IS NULL OR length(symbol) = 0) AND (isin IS NULL OR length(isin) = 0) THEN 'no_symbol_no_isin'
            WHEN symbol IS NULL OR length(symbol) = 0 THEN 'no_symbol' ELSE 'no_isin' END AS reason,
       CAST(count(*) AS BIGINT) AS n
FROM norm WHERE symbol IS NULL OR length(symbol) = 0 OR isin IS NULL OR length(isin) = 0
GROUP BY 1, 2"""
LISTING_CONFLICTS_SQL = _with(_LISTING_CTES) + """SELECT isin, CAST(count(DISTINCT symbol) AS BIGINT) AS n_symbols,
       list_sort(list_distinct(list(symbol))) AS symbols, list_sort(list_distinct(list(exchange))) AS exchanges
FROM listings GROUP BY isin HAVING count(DISTINCT symbol) >= 2"""

SELECT_CLOSE_SQL = "SELECT ticker, bar_time, fetched_at, close FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close)"
INGEST_PRICE_BARS_SQL = """WITH wins AS (
  SELECT ticker, bar_time, max(fetched_at) AS fetched_at, arg_max_null(close, fetched_at) AS close,
         arg_max_null(adj_close, fetched_at) AS adj_close, arg_max_null(volume, fetched_at) AS volume
  FROM price_bars GROUP BY ticker, bar_time)
SELECT ticker, CAST(bar_time AS DATE) AS trade_date, arg_max(close, bar_time) AS close,
       CASE WHEN isnan(arg_max_null(adj_close, bar_time)) THEN NULL ELSE arg_max_null(adj_close, bar_time) END AS adj_close,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS n_bars, max(fetched_at) AS last_fetched_at
FROM wins WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY 1, 2"""
QUARANTINED_BARS_SQL = """SELECT ticker, bar_time, max(fetched_at) AS fetched_at,
       CASE WHEN arg_max_null(close, fetched_at) IS NULL THEN 'null_close' ELSE 'nan_close' END AS reason
FROM price_bars GROUP BY ticker, bar_time
HAVING arg_max_null(close, fetched_at) IS NULL OR isnan(arg_max_null(close, fetched_at))"""
LOOKBACK_WINDOW_SQL = _with(_DAILY) + f"SELECT ticker, trade_date, close FROM daily WHERE {_LOOKBACK}"
UNIVERSE_PRICE_SCAN_SQL = _with(_UNIVERSE_CTES, _DAILY, _UNIVERSE_DAILY) + "SELECT ticker, trade_date, close FROM udaily"
MIN_HISTORY_SQL = _with(_UNIVERSE_CTES, _DAILY, _UNIVERSE_DAILY) + (
    "SELECT ticker, CAST(count(*) AS BIGINT) AS n_closes FROM udaily GROUP BY ticker HAVING count(*) > 10"
)
WEEKLY_CLOSE_SQL = _with(_DAILY, _weekly("daily")) + "SELECT ticker, week_end, close FROM weekly"
WEEKLY_GRID_SQL = _with(_DAILY, _weekly("daily"), _grid("weekly")) + "SELECT ticker, week_end, close FROM grid"
WEEKLY_RETURNS_SQL = _with(_DAILY, _weekly("daily"), _grid("weekly"), _PADDED) + (
    "SELECT ticker, week_end, ret FROM rets WHERE ret IS NOT NULL"
)
WEEKLY_RETURNS_DROP_SQL = _with(_DAILY, _weekly("daily"), _grid("weekly")) + """SELECT ticker, week_end, ret FROM (
  SELECT ticker, week_end, close / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY week_end), 0) - 1 AS ret FROM grid)
WHERE ret IS NOT NULL"""
WEEKLY_RETURN_SERIES_SQL = _with(_SERIES_CTES) + "SELECT ticker, week_end, close, ret FROM series"
PRICED_UNIVERSE_SQL = _with(_SERIES_CTES) + (
    "SELECT isin, ticker, symbol, name, exchange, ord FROM universe WHERE ticker IN (SELECT ticker FROM series)"
)
PRICE_COVERAGE_SQL = _with(_UNIVERSE_CTES, _DAILY, _UNIVERSE_DAILY) + """SELECT grp, CAST(count(*) AS BIGINT) AS requested,
       CAST(count(*) FILTER (WHERE found) AS BIGINT) AS found,
       count(*) FILTER (WHERE found) / count(*) AS ratio, count(*) FILTER (WHERE found) / count(*) >= 0.9 AS ok
FROM (SELECT CAST(floor((row_number() OVER (ORDER BY ord) - 1) / 60) AS BIGINT) AS grp,
             ticker IN (SELECT ticker FROM udaily) AS found FROM universe)
GROUP BY grp"""
PRICE_PERFORMANCE_SQL = _with(_UNIVERSE_CTES, _DAILY, _UNIVERSE_DAILY, _HISTORY, _weekly("hist")) + """, b AS (
  SELECT ticker, max(week_end) AS hi, greatest(min(week_end), CAST(max(week_end) - 1085 AS DATE)) AS anchor FROM weekly GROUP BY ticker)
SELECT b.ticker, CASE WHEN a.close > 0 THEN 100 * (l.close / a.close - 1) END AS price_perf_3yr
FROM b JOIN weekly l ON l.ticker = b.ticker AND l.week_end = b.hi
LEFT JOIN weekly a ON a.ticker = b.ticker AND a.week_end = b.anchor"""
PRICE_BAR_QUALITY_SQL = """WITH dl AS (
  SELECT ticker, bar_time, fetched_at, count(*) AS copies, any_value(close) AS close FROM price_bars GROUP BY 1, 2, 3),
pb AS (
  SELECT ticker, bar_time, sum(copies) AS rows, count(*) AS deliveries, arg_max_null(close, fetched_at) AS close,
         min(fetched_at) AS first_fetch
  FROM dl GROUP BY 1, 2)
SELECT ticker, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(deliveries) AS BIGINT) AS repeats,
       CAST(count(*) AS BIGINT) AS bars, CAST(count(*) FILTER (WHERE deliveries >= 2) AS BIGINT) AS revised,
       CAST(count(*) FILTER (WHERE close IS NULL) AS BIGINT) AS null_close,
       CAST(count(*) FILTER (WHERE isnan(close)) AS BIGINT) AS nan_close,
       CAST(count(*) FILTER (WHERE close = 0) AS BIGINT) AS zero_close,
       CAST(count(*) FILTER (WHERE first_fetch > timezone('UTC', bar_time) + INTERVAL 35 DAY) AS BIGINT) AS late
FROM pb GROUP BY ticker"""
APPROX_ACTIVE_TICKERS_SQL = """SELECT CAST(date_trunc('month', bar_time) AS DATE) AS month, CAST(count(DISTINCT ticker) AS BIGINT) AS active_tickers
FROM price_bars GROUP BY 1"""
EXCHANGE_PRICE_GAPS_SQL = _with(_LISTING_CTES, _DAILY) + """, gaps AS (
  SELECT n.isin, n.ticker AS nse_ticker, b.ticker AS bse_ticker, dn.trade_date, 100 * abs(db.close / dn.close - 1) AS gap
  FROM listings n JOIN listings b ON b.isin = n.isin AND n.exchange = 'NSE' AND b.exchange = 'BSE'
  JOIN daily dn ON dn.ticker = n.ticker AND dn.close > 0
  JOIN daily db ON db.ticker = b.ticker AND db.trade_date = dn.trade_date AND db.close > 0)
SELECT isin, nse_ticker, bse_ticker, count(*) AS common_days, min(trade_date) AS first_day, max(trade_date) AS last_day,
       median(gap) AS median_gap_pct, max(gap) AS max_gap_pct, count(*) FILTER (WHERE gap > 5) AS days_apart
FROM gaps GROUP BY 1, 2, 3"""
UNPIVOT_PRICES_SQL = _with(_DAILY) + "SELECT ticker, trade_date, close FROM daily"

FACTOR_SCAN_SQL = f"""SELECT week_end, mkt_rf, smb, hml, rmw, cma, wml, 'stored' AS factor_set FROM factor_returns
WHERE week_end >= {AS_OF} - {LOOKBACK_DAYS} AND week_end < {AS_OF}"""
ALIGN_FACTORS_SQL = _with(_SERIES_CTES, _FACTORS) + """SELECT s.ticker, s.week_end, s.ret, s.ret - 0.065 / 52 AS y,
       f.mkt_rf, f.smb, f.hml, f.rmw, f.cma, f.wml
FROM series s JOIN fac f ON f.week_end = s.week_end"""
FALLBACK_FACTORS_SQL = _with(_SERIES_CTES) + """SELECT week_end, avg(ret) - 0.065 / 52 AS mkt_rf, CAST(count(*) AS BIGINT) AS n_tickers
FROM series GROUP BY week_end"""

FUNDAMENTALS_SCAN_SQL = _with(_VALID_ANNUAL) + "SELECT row_id, symbol, year, sales, net_profit FROM scan"
PARSE_FISCAL_PERIOD_SQL = f"SELECT row_id, year, {_period('year')} AS period FROM annual_profit_loss"
VALID_ANNUAL_ROWS_SQL = _with(_VALID_ANNUAL) + "SELECT row_id, symbol, period, sales, net_profit FROM valid_annual"
ORDER_FISCAL_PERIODS_SQL = _with(_VALID_ANNUAL) + (
    "SELECT row_id, symbol, period, sales, net_profit, CAST(rn AS INTEGER) AS rn FROM ordered"
)
REVENUE_CAGR_SQL = _with(_VALID_ANNUAL, _TRAILING) + "SELECT symbol, revenue_cagr_3yr FROM tail3"
NET_MARGIN_AVG_SQL = _with(_VALID_ANNUAL, _TRAILING) + "SELECT symbol, npm_avg_3yr FROM tail3"
CLEAN_NUMBERS_SQL = """SELECT metric_id,
       CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap,
       CASE WHEN isnan(current_price) THEN NULL ELSE current_price END AS current_price,
       CASE WHEN isnan(roe) THEN NULL ELSE roe END AS roe,
       CASE WHEN isnan(dividend_yield) THEN NULL ELSE dividend_yield END AS dividend_yield
FROM key_metrics"""
JOIN_MARKET_CAP_SQL = _with(_UNIVERSE_CTES, _MARKET_CAP) + (
    "SELECT u.isin, u.symbol, mc.market_cap_cr FROM universe u LEFT JOIN mc ON mc.symbol = u.symbol"
)
FUNDAMENTALS_ENRICHMENT_SQL = _with(_VALID_ANNUAL, _TRAILING, _MARKET_CAP) + f""", syms AS (
  SELECT upper({_strip('ticker')}) AS symbol FROM key_metrics UNION SELECT upper({_strip('ticker')}) FROM annual_profit_loss)
SELECT s.symbol, mc.market_cap_cr, t.revenue_cagr_3yr, t.npm_avg_3yr
FROM syms s LEFT JOIN mc ON mc.symbol = s.symbol LEFT JOIN tail3 t ON t.symbol = s.symbol"""

RESOLVE_CLASSIFICATION_SQL = """SELECT ticker,
       CASE WHEN sector IS NULL OR sector = '' THEN 'Unknown' ELSE sector END AS sector,
       CASE WHEN industry IS NULL OR industry = '' THEN 'Unknown' ELSE industry END AS industry
FROM valuation_inputs"""

EXCLUSION_SET_SQL = _with(_EDITS) + """SELECT symbol, min(edited_at) AS excluded_at, CAST(count(*) AS BIGINT) AS n_deletes
FROM kept GROUP BY symbol"""
# Without a reset, a batch applied to the stored set equals the fold of the whole log.
UPDATE_EXCLUSIONS_SQL = _with(_EDITS) + "SELECT DISTINCT symbol FROM kept"


def _ols(obs: str, xs: list, name: str = "fits") -> str:
    """CTEs solving per-ticker least squares of y on an intercept and ``xs`` from ``obs``:
    sample covariances, then one materialised Gauss-Jordan step per pivot.  The last CTE,
    ``name``, holds ticker, n_obs, alpha, b_<x>, sd_y and m_<x>; fits are null when
    n_obs <= p + 1 or a pivot is at most 1e-10 of its factor's variance."""
    p = len(xs)
    mom = [f"count(*) AS n_obs", "avg(y) AS m_y", "stddev_samp(y) AS sd_y"]
    mom += [f"avg({x}) AS m_{i}" for i, x in enumerate(xs)]
    mom += [f"covar_samp({xs[i]}, {xs[j]}) AS a_{i}_{j}" for i in range(p) for j in range(p)]
    mom += [f"covar_samp({x}, y) AS r_{i}" for i, x in enumerate(xs)]
    keep = ["ticker", "n_obs", "m_y", "sd_y"] + [f"m_{i}" for i in range(p)] + [f"v_{i}" for i in range(p)]
    ctes = [f"g0 AS MATERIALIZED (SELECT *, {', '.join(f'a_{i}_{i} AS v_{i}' for i in range(p))}, true AS ok "
            f"FROM (SELECT ticker, {', '.join(mom)} FROM {obs} GROUP BY ticker))"]
    for k in range(p):
        piv = f"a_{k}_{k}"
        ok = f"(ok AND v_{k} > 0 AND {piv} > 1e-10 * v_{k})"
        cols = []
        for i in range(p):
            for j in range(p):
                if i == k:
                    cols.append(f"CASE WHEN {ok} THEN a_{k}_{j} / {piv} END AS a_{i}_{j}")
                else:
                    cols.append(f"CASE WHEN {ok} THEN a_{i}_{j} - a_{i}_{k} * a_{k}_{j} / {piv} END AS a_{i}_{j}")
            if i == k:
                cols.append(f"CASE WHEN {ok} THEN r_{k} / {piv} END AS r_{i}")
            else:
                cols.append(f"CASE WHEN {ok} THEN r_{i} - a_{i}_{k} * r_{k} / {piv} END AS r_{i}")
        ctes.append(f"g{k + 1} AS MATERIALIZED (SELECT {', '.join(keep)}, {', '.join(cols)}, {ok} AS ok FROM g{k})")
    good = f"(ok AND n_obs > {p + 1})"
    alpha = "m_y" + "".join(f" - r_{i} * m_{i}" for i in range(p))
    out = [f"CASE WHEN {good} THEN r_{i} END AS b_{x}" for i, x in enumerate(xs)]
    out += [f"m_{i} AS m_{x}" for i, x in enumerate(xs)]
    ctes.append(f"{name} AS (SELECT ticker, CAST(n_obs AS BIGINT) AS n_obs, CASE WHEN {good} THEN {alpha} END AS alpha, "
                f"{', '.join(out)}, sd_y FROM g{p})")
    return ",\n".join(ctes)


_SIX = ["mkt_rf", "smb", "hml", "rmw", "cma", "wml"]

_OBS = """obs AS (
  SELECT s.ticker, s.week_end, s.ret - 0.065 / 52 AS y, f.mkt_rf, f.smb, f.hml, f.rmw, f.cma, f.wml
  FROM series s JOIN fac f ON f.week_end = s.week_end)"""

_ER = "0.065 + 52 * (" + " + ".join(f"b_{x} * m_{x}" for x in _SIX) + ")"

_FITS_CTES = ",\n".join([_SERIES_CTES, _FACTORS, _OBS, _ols("obs", _SIX), f"""scored AS (
  SELECT *, {_ER} AS expected_return,
         CASE WHEN sqrt(52) * sd_y > 0 THEN ({_ER} - 0.065) / (sqrt(52) * sd_y) END AS expected_sharpe
  FROM fits)"""])

FACTOR_BETAS_SQL = _with(_FITS_CTES) + (
    "SELECT ticker, n_obs, alpha, " + ", ".join(f"b_{x} AS beta_{x}" for x in _SIX) + " FROM scored"
)
FACTOR_MODEL_FITS_SQL = _with(_FITS_CTES) + (
    "SELECT ticker, n_obs, alpha, " + ", ".join(f"b_{x} AS beta_{x}" for x in _SIX) + """, expected_return, expected_sharpe FROM scored
UNION ALL
SELECT DISTINCT ticker, 0, """ + ", ".join(["CAST(NULL AS DOUBLE)"] * 9) + """ FROM series WHERE ticker NOT IN (SELECT ticker FROM scored)"""
)
EXPECTED_RETURN_SQL = _with(_FITS_CTES) + "SELECT ticker, expected_return FROM scored"
EXPECTED_SHARPE_SQL = _with(_FITS_CTES) + "SELECT ticker, expected_sharpe FROM scored"
SHARPE_FILTER_SQL = _with(_FITS_CTES) + """SELECT u.isin, u.ticker, u.symbol, u.name, u.exchange, u.ord, s.expected_sharpe, s.expected_return
FROM universe u JOIN scored s ON s.ticker = u.ticker
WHERE s.expected_sharpe IS NOT NULL AND NOT isnan(s.expected_sharpe) AND s.expected_sharpe > 1.0 AND s.expected_return IS NOT NULL"""
SHARPE_THRESHOLD_SWEEP_SQL = _with(_FITS_CTES) + """SELECT t.threshold, CAST(count(s.ticker) FILTER (WHERE s.expected_sharpe > t.threshold) AS BIGINT) AS n_pass,
       CAST(count(s.ticker) AS BIGINT) AS n_fitted
FROM (SELECT CAST(i * 0.25 AS DOUBLE) AS threshold FROM range(13) r(i)) t
LEFT JOIN (SELECT * FROM scored WHERE expected_sharpe IS NOT NULL AND NOT isnan(expected_sharpe)) s ON true
GROUP BY t.threshold"""

_MARKET = """market AS (SELECT week_end, avg(ret) - 0.065 / 52 AS mkt_rf FROM series GROUP BY week_end),
obs1 AS (SELECT s.ticker, s.week_end, s.ret - 0.065 / 52 AS y, m.mkt_rf FROM series s JOIN market m ON m.week_end = s.week_end)"""

FALLBACK_FACTOR_SCREEN_SQL = _with(_SERIES_CTES, _MARKET, _ols("obs1", ["mkt_rf"], "fits1")) + """SELECT ticker, n_obs, b_mkt_rf AS beta_mkt_rf,
       0.065 + 52 * b_mkt_rf * m_mkt_rf AS expected_return,
       (52 * b_mkt_rf * m_mkt_rf) / (sqrt(52) * sd_y) AS expected_sharpe
FROM fits1
WHERE sd_y > 0 AND b_mkt_rf IS NOT NULL AND (52 * b_mkt_rf * m_mkt_rf) / (sqrt(52) * sd_y) > 1.0"""

_PERF = """pb AS (
  SELECT ticker, max(week_end) AS hi, greatest(min(week_end), CAST(max(week_end) - 1085 AS DATE)) AS anchor FROM weekly GROUP BY ticker),
perf AS (
  SELECT pb.ticker, CASE WHEN a.close > 0 THEN 100 * (l.close / a.close - 1) END AS price_perf_3yr
  FROM pb JOIN weekly l ON l.ticker = pb.ticker AND l.week_end = pb.hi
  LEFT JOIN weekly a ON a.ticker = pb.ticker AND a.week_end = pb.anchor)"""

ENRICH_CANDIDATES_SQL = _with(_FITS_CTES, _VALID_ANNUAL, _TRAILING, _MARKET_CAP, _PERF) + """SELECT u.isin, u.ticker, u.symbol, s.expected_sharpe, s.expected_return,
       mc.market_cap_cr, t.revenue_cagr_3yr, t.npm_avg_3yr, p.price_perf_3yr
FROM universe u JOIN scored s ON s.ticker = u.ticker
LEFT JOIN mc ON mc.symbol = u.symbol LEFT JOIN tail3 t ON t.symbol = u.symbol LEFT JOIN perf p ON p.ticker = u.ticker
WHERE s.expected_sharpe IS NOT NULL AND NOT isnan(s.expected_sharpe) AND s.expected_sharpe > 1.0 AND s.expected_return IS NOT NULL"""
