"""A Merkle manifest of a dataset: one digest vouches for every row, and each row can be checked on its own.

Every 16 consecutive nodes of a level are hashed to one node of the next, first within each source and then
over the sources' roots. The levels are stored as rows that name their parent. To check a row, a recursive
query climbs from it to the root, hashing it with its siblings on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import global_rank, running_shares
from orderlens.session import stored

WIDTH = 16
#: The number of the tree over all sources' roots; sources are numbered from 0.
TOP = -1

#: Leaves of one run share their way up, so a row of ``climb`` is a run of leaves: the hashes folded so far, one per leaf,
#: and the siblings passed on the way.
CLIMB_SQL = """
WITH RECURSIVE climb (run, folded, siblings, parent, place) AS (
    SELECT run, folded, CAST('' AS STRING), parent, place FROM {runs}
    UNION ALL
    SELECT
        run,
        transform(folded, f -> sha2(concat(left_side, f, right_side), 256)),
        concat(siblings, left_side, right_side),
        parent,
        place
    FROM (
        SELECT
            c.run, c.folded, c.siblings, n.parent, n.place,
            array_join(slice(n.members, 1, c.place), '') AS left_side,
            array_join(slice(n.members, c.place + 2, {width}), '') AS right_side
        FROM climb c JOIN {nodes} n ON c.parent = n.node
    )
)
SELECT run, folded, siblings FROM climb WHERE parent IS NULL
"""


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written with its length in bytes, so that no two rows are written alike; null is ``-``."""
    text = lambda v: v.cast("string")
    written = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(text(v)), F.lit(":"), text(v))) for v in values]
    return F.sha2(F.concat(*written), 256)


def document_digest(text: Column | None = None) -> Column:
    """Digest of a row of documents, or of the same row with another ``text``."""
    return row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), F.col("text") if text is None else text)


def _linked(nodes: DataFrame, level: int, sources: int) -> DataFrame:
    """``nodes`` (tree, n, position) with the run that holds them on the next level and their place in it; null above the root."""
    more = F.col("n") > 1
    above = F.concat_ws("/", "tree", F.lit(level + 1), F.floor(F.col("position") / WIDTH))
    top = F.when((F.col("tree") != TOP) & F.lit(sources > 1), F.concat_ws("/", F.lit(TOP), F.lit(1), F.floor(F.col("tree") / WIDTH)))
    return nodes.withColumns({"parent": F.when(more, above).otherwise(top), "place": (F.when(more, F.col("position")).otherwise(F.col("tree")) % WIDTH).cast("int")})


def _levels(nodes: DataFrame, level: int, sources: int) -> tuple[list[DataFrame], DataFrame]:
    """The stored runs of every level above ``nodes``, and the last node of each tree (tree, digest)."""
    levels, last = [], [nodes.where("n = 1").select("tree", "digest")]
    while not (rest := nodes.where("n > 1")).isEmpty():
        level += 1
        groups = rest.groupBy("tree", F.ceil(F.col("n") / WIDTH).alias("n_"), F.floor(F.col("position") / WIDTH).alias("position_"))
        runs = groups.agg(F.array_sort(F.collect_list(F.struct("position", "digest")))["digest"].alias("members"))
        runs = runs.withColumnsRenamed({"n_": "n", "position_": "position"}).withColumn("digest", F.sha2(F.array_join("members", ""), 256))
        nodes = stored(_linked(runs, level, sources).withColumn("node", F.concat_ws("/", "tree", F.lit(level), "position")), "merkle-level")
        levels.append(nodes)
        last.append(nodes.where("n = 1").select("tree", "digest"))
    while len(last) > 1:
        last = [last[0].union(last[1]), *last[2:]]
    return levels, last[0]


def verify(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check every row against it.

    ``rows`` has doc_id, source, leaf (the digest that the manifest vouches for) and found (the row's digest
    now). The result has doc_id, leaf, subroot (of the source), root, siblings (all digests that a proof needs, joined),
    folded_root (what ``found`` leads to) and verified. Rows are ordered by doc_id, nulls first, then by leaf; a
    null source is a source of its own and comes first. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    named = rows.select("doc_id", "leaf", "found", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"), F.lit(1).alias("one"))
    named = stored(named, "merkle-leaves")  # else sorting would hash the texts twice
    placed = running_shares(named, "name", [F.asc_nulls_first("doc_id"), F.col("leaf")], "one", "row", "share").drop("share")
    trees = global_rank(named.groupBy("name").agg(F.count(F.lit(1)).alias("n")), [F.col("name")], "tree").withColumn("tree", F.col("tree") - 1).checkpoint()
    sources = trees.count()

    position = F.col("row") - 1
    runs = placed.join(trees, "name").groupBy("tree", F.ceil(F.col("n") / WIDTH).alias("n"), F.floor(position / WIDTH).alias("position"))
    leaves = runs.agg(F.array_sort(F.collect_list(F.struct("row", "doc_id", "leaf", "found"))).alias("leaves"))
    # A lone leaf is its source's root; a run of several is hashed.
    single = (F.col("n") == 1) & (F.size("leaves") == 1)
    leaves = leaves.withColumn("digest", F.when(single, F.col("leaves")[0]["leaf"]).otherwise(F.sha2(F.array_join("leaves.leaf", ""), 256)))
    leaves = stored(_linked(leaves, 1, sources).withColumn("run", F.concat_ws("/", "tree", "position")).withColumn("single", single), "merkle-leaf-runs")

    levels, subroots = _levels(leaves.select("tree", "n", "position", "digest"), 1, sources)
    subroots = subroots.checkpoint()
    above, root = _levels(subroots.select(F.lit(TOP).alias("tree"), F.lit(sources).alias("n"), F.col("tree").alias("position"), "digest"), 0, sources)
    nodes = spark.createDataFrame([], "node string, parent string, place int, members array<string>")
    for level in [*levels, *above]:
        nodes = nodes.union(level.select("node", "parent", "place", "members"))

    beside = lambda i: F.concat(F.array_join(F.slice("leaves.leaf", F.lit(1), i), ""), F.array_join(F.slice("leaves.leaf", i + 2, F.lit(WIDTH)), ""))
    around = lambda leaf, i: F.concat(F.array_join(F.slice("leaves.leaf", F.lit(1), i), ""), leaf["found"], F.array_join(F.slice("leaves.leaf", i + 2, F.lit(WIDTH)), ""))
    folded = F.transform("leaves", lambda leaf, i: F.when(F.col("single"), leaf["found"]).otherwise(F.sha2(around(leaf, i), 256)))
    climbed = _climb(leaves.select("run", "parent", "place", folded.alias("folded")), nodes)
    found = leaves.join(climbed, "run").join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    found = found.select("subroot", "siblings", "folded", "leaves", F.posexplode("leaves").alias("i", "row"))
    root = root.first()
    result = found.select(
        "row.doc_id", "row.leaf", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
        F.concat(beside(F.col("i")), "siblings").alias("siblings"), F.get("folded", F.col("i")).alias("folded_root"),
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def _climb(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """run, folded and siblings at the root. The result is stored while Spark's limit on rows of recursive queries is lifted."""
    spark, limit = runs.sparkSession, "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return stored(spark.sql(CLIMB_SQL, runs=runs, nodes=nodes, width=WIDTH), "merkle-climb")
    finally:
        spark.conf.set(limit, before)
