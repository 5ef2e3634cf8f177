"""Declared schemas of the stored input tables and a checked reader.

Each table is read with its declared ``StructType``.  Before reading, the file footer's
schema is compared with the declaration and any missing column or changed type raises
:class:`SchemaMismatch`, so a changed upstream export fails loudly instead of turning
into nulls.  Extra columns in the files are allowed and ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS, NTZ, DT = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampType(),
    T.TimestampNTZType(),
    T.DateType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "nse_listings": _schema(("line_no", L), ("ticker", S), ("isin", S), ("name_of_company", S)),
    "bse_listings": _schema(
        ("line_no", L), ("fin_instrm_id", L), ("tckr_symb", S), ("isin", S), ("fin_instrm_nm", S), ("sctr_cd", S)
    ),
    "companies": _schema(("company_id", L), ("ticker", S), ("data_available", I), ("last_refreshed", NTZ)),
    "price_bars": _schema(
        ("ticker", S), ("bar_time", NTZ), ("open", D), ("high", D), ("low", D), ("close", D),
        ("adj_close", D), ("volume", L), ("source", S), ("fetched_at", TS),
    ),
    "factor_returns": _schema(
        ("week_end", DT), ("mkt_rf", D), ("smb", D), ("hml", D), ("rmw", D), ("cma", D), ("wml", D), ("rf", D)
    ),
    "annual_profit_loss": _schema(
        ("row_id", L), ("ticker", S), ("year", S), ("sales", D), ("expenses", D), ("net_profit", D), ("eps", D)
    ),
    "key_metrics": _schema(
        ("metric_id", L), ("ticker", S), ("market_cap", D), ("current_price", D), ("roe", D),
        ("dividend_yield", D), ("as_of", NTZ),
    ),
    "valuation_inputs": _schema(
        ("ticker", S), ("sector", S), ("industry", S), ("roce", D), ("margin", D), ("debt", D), ("reserves", D),
        ("assets", D), ("eps", D), ("current_price", D), ("current_pe", D), ("fetched_at", NTZ),
    ),
    "exclusion_edits": _schema(
        ("edit_id", L), ("session_id", S), ("action", S), ("symbol", S), ("edited_at", TS), ("received_at", TS)
    ),
}


# Tables that the company database keeps.
COMPANY_TABLES = ("companies", "annual_profit_loss", "key_metrics")


@dataclass(frozen=True)
class Database:
    """The company database as a source: a connection URL and, in ``options``, its driver and
    credentials.  ``fmt`` may name any other Spark source."""

    url: str
    options: dict = field(default_factory=dict)
    fmt: str = "jdbc"


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, check: bool = True, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read stored table ``name`` with its declared schema.

    Parquet (the default) reads ``<root>/<name>.parquet``.  Any other Spark source is read
    through ``spark.read.format(fmt)``: for ``jdbc`` ``root`` is the connection URL and the
    table is ``name`` (driver and credentials go in ``options``); for file formats the path
    is ``<root>/<name>.<fmt>``.  Non-Parquet sources must carry the declared column names;
    their values are cast to the declared types.
    """
    declared = SCHEMAS[name]
    if fmt == "parquet":
        path = table_path(root, name)
        if check:
            check_schema(spark.read.parquet(path).schema, declared, name)
        return spark.read.schema(declared).parquet(path)
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        raw = reader.option("url", root).option("dbtable", name).load()
    else:
        raw = reader.load(f"{root.rstrip('/')}/{name}.{fmt}")
    have = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in declared.fields if f.name.lower() not in have]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
    return raw.select([raw[have[f.name.lower()]].cast(f.dataType).alias(f.name) for f in declared.fields])


def delivery_files(spark: SparkSession, name: str, source: str, most_at_once: int | None = None) -> DataFrame:
    """Stream of the files of table ``name`` under ``source`` (a folder or glob): all that wait in
    one batch, or ``most_at_once``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return (reader.option("maxFilesPerTrigger", most_at_once) if most_at_once else reader).parquet(source)
