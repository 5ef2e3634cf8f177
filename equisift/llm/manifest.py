"""A Merkle manifest of a data set: one digest that vouches for every document.

Each document is a leaf, digested with all its fields.  The leaves of a source, in the order
of their ids, are digested in runs of sixteen, the results again, and so on up to the source's
own digest, the *subroot*.  The subroots are treated likewise up to the *root*.

Every level is stored as rows that name their parent.  To check a received copy, a recursive
query climbs from the leaves to the root: at each node it appends the digests of the node's
siblings, which are the proof, and folds the received document's digest with them.  The
copy is genuine if that gives the root.  The leaves of a run climb together, as all they
need above their run is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisift.llm.store import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Nodes that are digested together.
RUN = 16
# Levels that the climb may take; sixteen to this power is more than any number of leaves.
MOST_LEVELS = 64

CLIMB = """
WITH RECURSIVE climb(base, node, folded, proof, subroot) MAX RECURSION LEVEL {most} AS (
  SELECT node, node, folded, '', CAST(NULL AS STRING) FROM {runs}
  UNION ALL
  SELECT c.base, n.parent, transform(c.folded, f -> sha2(concat(n.before, f, n.after), 256)),
         concat(c.proof, n.before, n.after), coalesce(c.subroot, n.subroot)
  FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT base, folded, proof, subroot FROM climb WHERE node.level = {level} AND node.first = {first}
"""
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def leaf_digest(fields: dict[str, Column]) -> Column:
    """Digest of a document's fields: each as its length in bytes, a colon and its value, or
    as a dash if it is null."""
    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(told(v) for v in fields.values())), 256)


def _placed(rows: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``place``, which rises along ``tree`` and ``order``, with ``pos``, the
    row's number within its tree, and ``n``, the tree's rows.

    Ranges of rows are sorted side by side.  What a tree has in earlier ranges is added up
    from one count for each range, so no tree has to be in one task.
    """
    by = [F.col(c).asc_nulls_first() for c in [tree, *order]]
    rows = materialize(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(
        "place", F.monotonically_increasing_id()), name)
    part = F.shiftright("place", 33)
    ranges = Window.partitionBy("tree_")
    parts = rows.groupBy(F.col(tree).alias("tree_"), part.alias("part")).agg(F.min("place").alias("start"), F.count("*").alias("here"))
    parts = parts.withColumn("n", F.sum("here").over(ranges)).withColumn(
        "before", F.sum("here").over(ranges.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("here"))
    return rows.join(parts, (part == F.col("part")) & F.col(tree).eqNullSafe(F.col("tree_"))).withColumn(
        "pos", F.col("place") - F.col("start") + F.col("before")).drop("tree_", "part", "start", "here", "before")


def _runs(nodes: DataFrame, tree: str, level: int, *more: str) -> DataFrame:
    """Nodes of one level in runs: their ``kids`` in order, and the run's own ``node``."""
    kids = F.array_sort(F.collect_list(F.struct("pos", "place", "digest", *more)))
    return nodes.groupBy(tree, F.expr(f"pos div {RUN}").alias("up")).agg(kids.alias("kids"), F.first("n").alias("n")).select(
        tree, F.col("up").alias("pos"), F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n"), F.col("kids")[0]["place"].alias("place"),
        F.struct(F.lit(level).alias("level"), F.col("kids")[0]["place"].alias("first")).alias("node"), "kids",
        # A lone leaf or subroot stands for itself.
        F.when(F.col("n") == 1, F.col("kids")[0]["digest"]).otherwise(
            F.sha2(F.array_join("kids.digest", ""), 256)).alias("digest"))


def _beside(kids: Column, i: Column) -> tuple[Column, Column]:
    """The digests before and after the ``i``-th of a run, joined."""
    return (F.array_join(F.slice(kids["digest"], F.lit(1), i), ""),
            F.array_join(F.slice(kids["digest"], i + 2, F.lit(RUN)), ""))


def _grown(nodes: DataFrame, tree: str, level: int, links: list[DataFrame]) -> tuple[DataFrame, int]:
    """Digest each tree's nodes up to a single one.  Adds the linked rows of every level to
    ``links``; returns the last node of each tree, and the level reached."""
    tops, columns = [], [tree, "pos", "n", "place", "node", "digest"]
    nodes = nodes.select(*columns, "subroot")
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        tops.append(nodes.where("n = 1"))
        level += 1
        runs = materialize(_runs(nodes.where("n > 1"), tree, level, "node", "subroot"), "manifest_runs")
        before, after = _beside(F.col("kids"), F.col("i"))
        links.append(runs.select(F.col("node").alias("parent"), "kids", F.posexplode("kids").alias("i", "kid")).select(
            "kid.node", "parent", before.alias("before"), after.alias("after"), "kid.subroot"))
        nodes = runs.select(*columns, F.lit(None).cast("string").alias("subroot"))
        most = -(-most // RUN)
    for some in tops:
        nodes = nodes.unionByName(some)
    return nodes, level


def audit(docs: DataFrame, received: dict[str, str] | None = None, fields: tuple[str, ...] = FIELDS,
          id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Build the manifest of ``docs`` and check what was received against it.

    ``received`` names, for fields that may have changed on the way, the columns that hold them
    as received.  Returns one row per row of ``docs``: ``doc_id``, its ``leaf``, the ``subroot``
    of its source, the ``root``, its ``proof`` (the siblings' digests from the leaf's own run
    to the root, joined), ``folded_root``, to which proof and received fields lead, and
    ``verified``, whether that is the root.

    Null fields count as such; null ids and the null source come first.  Rows that repeat an id
    are leaves of their own, in the order of their digests.  An empty table gives no rows.
    """
    own = {f: F.col(f) for f in fields}
    leaves = docs.select(
        F.col(source_col).alias("source"), F.col(id_col).alias("doc_id"), leaf_digest(own).alias("digest"),
        leaf_digest(own | {f: F.col(c) for f, c in (received or {}).items()}).alias("received"))
    leaves = _placed(leaves, "source", ["doc_id", "digest"], "manifest_leaves")

    runs = materialize(_runs(leaves, "source", 0, "doc_id", "received").withColumn("folded", F.transform(
        "kids", lambda kid, i: F.when(F.size("kids") == 1, kid["received"]).otherwise(
            F.sha2(F.concat(_beside(F.col("kids"), i)[0], kid["received"], _beside(F.col("kids"), i)[1]), 256)))), "leaf_runs")
    links: list[DataFrame] = []
    tops, level = _grown(runs.withColumn("subroot", F.lit(None).cast("string")), "source", 0, links)
    tops = tops.select("source", F.lit(0).alias("all"), "node", "digest", F.col("digest").alias("subroot"))
    subroots = _placed(tops, "all", ["source"], "subroots")
    root, level = _grown(subroots, "all", level, links)
    top = root.select("node.*", "digest").first()
    if top is None:
        return _audited(runs.withColumn("proof", F.lit("")).withColumn("subroot", F.lit("")), "")
    return _audited(runs.drop("folded").join(_climb(runs, links, top), runs["node"] == F.col("base")), top.digest)


def _climb(runs: DataFrame, links: list[DataFrame], top) -> DataFrame:
    """What the leaves of every run fold to at the ``top``, and their proof above the run."""
    spark = runs.sparkSession
    nodes = runs.select("node", F.col("node").alias("parent"), *(F.lit("").alias(c) for c in ("before", "after", "subroot"))).limit(0)
    for some in links:
        nodes = nodes.unionByName(some)
    nodes = materialize(nodes, "manifest_nodes")
    limit = spark.conf.get(ROW_LIMIT)
    # The rows of a climb grow with the data set; its levels are what is bounded.
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return materialize(spark.sql(CLIMB, runs=runs, nodes=nodes, most=MOST_LEVELS, level=top.level, first=top.first), "climbed")
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def _audited(runs: DataFrame, root: str) -> DataFrame:
    one = F.posexplode("kids").alias("i", "kid")
    before, after = _beside(F.col("kids"), F.col("i"))
    return runs.select("kids", "folded", "proof", "subroot", one).select(
        "kid.doc_id", F.col("kid.digest").alias("leaf"), F.coalesce("subroot", F.lit(root)).alias("subroot"), F.lit(root).alias("root"),
        F.concat(before, after, "proof").alias("proof"), F.col("folded")[F.col("i")].alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == root)


def audit_report(docs: DataFrame, received: dict[str, str] | None = None, **columns) -> DataFrame:
    """:func:`audit` with a digest in place of each proof."""
    found = audit(docs, received, **columns)
    return found.withColumn("proof", F.sha2("proof", 256)).withColumnRenamed("proof", "proof_sha256")
