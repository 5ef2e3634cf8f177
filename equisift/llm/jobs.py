"""Jobs over the stored text tables, as functions of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisift.llm.exact import exact_duplicates
from equisift.llm.licenses import scan_licenses
from equisift.llm.lines import drop_repeated_lines
from equisift.llm.mixing import mixing_plan
from equisift.llm.packing import pack_documents
from equisift.llm.quality import quality_report
from equisift.llm.simhash import simhash_groups
from equisift.llm.store import read_documents
from equisift.llm.toxicity import score_toxicity, train
from equisift.llm.warc import archived_pages, capture_history, write_archives
from equisift.llm.windows import drop_repeated_windows
from equisift.sources.storage import work_path


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash_groups(read_documents(spark, root))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays."""
    return exact_duplicates(read_documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources at their target weights takes of each document."""
    return mixing_plan(read_documents(spark, root))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in the packed training sequences."""
    return pack_documents(read_documents(spark, root))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, from a model fitted on the labelled ones."""
    docs = read_documents(spark, root)
    return score_toxicity(docs, train(docs, read_documents(spark, root, "labels")))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality_report(read_documents(spark, root))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licenses(read_documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that repeat from earlier ones."""
    return drop_repeated_lines(read_documents(spark, root))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    path = work_path(spark, "text", "archives", unique=True)
    write_archives(read_documents(spark, root, "pages"), path)
    return archived_pages(capture_history(spark, path))


def repeated_windows(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the words that earlier ones already say."""
    kept = drop_repeated_windows(read_documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
