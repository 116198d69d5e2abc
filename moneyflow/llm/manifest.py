"""A Merkle tree over a corpus: one hash names its exact content, and every document can be checked on its own.

Each document is a leaf. Leaves of one source stand in order of doc_id; every 16 in a row become one node, the hash
of their hashes, and so on up to the source's hash. The sources' hashes, in order of source, give the root likewise.

The tree is built level by level and stored as rows that each know their parent. A recursive query then climbs it
from all leaves at once, a row for each step with the siblings that it appends, and folds the hash of each document as
it is now into the hashes above. The 16 leaves of a run share all siblings above it, so they climb in one row, each
with its own folded hash; equal ones are folded once. Every node is stored once for each part of the sorted leaves that
it spans and is met only by runs of that part: the few nodes near the root are no hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyflow.llm.storage import materialise

FAN_OUT = 16
SOURCES = -1  # the tree over the sources' hashes
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
NODE = ("tree long, level int, pos long, part long, next_tree long, next_level int, next_pos long, children string, "
        "subroot string, root string")

#: One step from a node to its parent: siblings before and after it enclose each folded hash. A source's own hash has
#: a row without children, which leads on to the tree of sources. Hashes travel as bytes and are hashed as hex.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT tree AS home, run, part, 0 AS step, tree, 1 AS level, run AS pos, folded, X'' AS siblings,
         CAST(NULL AS STRING) AS subroot, CAST(NULL AS STRING) AS root
  FROM {runs}
  UNION ALL
  SELECT home, run, part, step + 1, next_tree, next_level, next_pos,
         CASE WHEN children IS NULL THEN folded
              ELSE transform(folded, f -> unhex(sha2(concat(left(children, slot * 64), lower(hex(f)), substring(children, slot * 64 + 65)), 256))) END,
         CASE WHEN children IS NULL THEN X'' ELSE unhex(concat(left(children, slot * 64), substring(children, slot * 64 + 65))) END,
         subroot, root
  FROM (SELECT c.home, c.run, c.part, c.step, c.folded, CAST(c.pos % 16 AS INT) AS slot,
               n.next_tree, n.next_level, n.next_pos, n.children, n.subroot, n.root
        FROM climb c JOIN {nodes} n
          ON n.tree = c.tree AND n.level = c.level + 1 AND n.pos = c.pos DIV 16 AND n.part = c.part)
)
SELECT home AS tree, run, step, CASE WHEN root IS NOT NULL THEN folded END AS folded, siblings, subroot, root FROM climb WHERE step > 0
"""


def leaf_hash(text: Column) -> Column:
    """SHA-256 of doc_id, source, lang, n_chars and ``text``: length in bytes, a colon and the value; ``-`` for null."""

    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")), field(text)), 256)


def numbered(spark: SparkSession, rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``rows`` with their place in their group (``pos``), the group's size (``n``) and its first row's number
    (``first``, which ascends with the groups), and the part of the sorted table that holds them (``part``).

    The table is sorted by ranges, and each part counts its own rows. Only these counts are summed up over the parts,
    so that a group may fill most of the table.
    """
    keys = [*group, *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    placed = materialise(spark, dealt.withColumn("part", F.shiftright("at", 33)), name)
    counts = placed.groupBy("part", *group).agg(F.min("at").alias("start"), F.count("*").alias("rows"))
    whole = Window.partitionBy(*group)
    counts = counts.select("part", *group, "start", F.sum("rows").over(whole).alias("n"), F.min("start").over(whole).alias("first"),
                           (F.sum("rows").over(whole.orderBy("part")) - F.col("rows")).alias("before"))
    left, right = placed.alias("l"), counts.alias("r")
    same = F.col("l.part") == F.col("r.part")
    for key in group:
        same &= F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}"))
    return left.join(right, same).select("l.*", "n", "first", (F.col("before") + F.col("at") - F.col("start")).alias("pos")).drop("at")


def parents(level: DataFrame) -> DataFrame:
    """Hash every 16 nodes in a row of those trees that still have several; ``low`` and ``high`` are the parts they span."""
    children = F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("pos", "digest"))), lambda x: x.digest))
    up = level.where("width > 1").groupBy("tree", F.expr(f"pos DIV {FAN_OUT}").alias("pos"), F.ceil(F.col("width") / FAN_OUT).alias("width"))
    up = up.agg(children.alias("children"), F.min("low").alias("low"), F.max("high").alias("high"))
    return up.withColumn("digest", F.sha2("children", 256))


def levels(spark: SparkSession, level: DataFrame, number: int) -> list[DataFrame]:
    """All levels above ``level`` (tree, pos, width, digest, low, high), each as a table of its own."""
    widest = level.agg(F.max("width")).first()[0] or 0
    built = []
    while widest > 1:
        number, widest = number + 1, -(-widest // FAN_OUT)
        level = materialise(spark, parents(level), "merkle-level").withColumn("level", F.lit(number))
        built.append(level)
    return built


def tree_nodes(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """All nodes above the runs, once for each part of the leaves that they span (``NODE``)."""
    bottom = runs.select("tree", F.col("run").alias("pos"), "width", "digest", F.col("part").alias("low"), F.col("part").alias("high"), F.lit(1).alias("level"))
    inner = levels(spark, bottom, 1)
    tops = bottom.where("width = 1")
    for level in inner:
        tops = tops.unionByName(level.where("width = 1").select(tops.columns))
    sources = numbered(spark, tops.select("tree", "level", "digest", "low", "high"), [], ["tree"], "merkle-sources")
    above = levels(spark, sources.select(F.lit(SOURCES).cast("long").alias("tree"), "pos", F.col("n").alias("width"), "digest", "low", "high"), 0)

    spanned = F.explode(F.sequence("low", "high")).alias("part")
    none = F.lit(None).cast("string")
    own = [F.col("tree"), F.col("level"), F.col("pos")]
    root = F.when((F.col("tree") == SOURCES) & (F.col("width") == 1), F.col("digest"))
    nodes = sources.select("tree", F.col("level") + 1, F.lit(0).cast("long"), spanned, F.lit(SOURCES).cast("long"), F.lit(0), "pos", none,
                           "digest", F.when(F.col("n") == 1, F.col("digest")))
    for level in [*inner, *above]:
        nodes = nodes.union(level.select(*own, spanned, *own, "children", none, root))
    return materialise(spark, nodes.toDF(*(c.split()[0] for c in NODE.split(", "))), "merkle-nodes")


def verify(spark: SparkSession, documents: DataFrame, received: str = "received_text") -> DataFrame:
    """Build the tree over ``documents`` and check the text in column ``received`` of each against it.

    Returns for each row doc_id, leaf, subroot (its source's hash), root, proof_sha256 (hash of all siblings on the way
    up, each level from left to right), folded_root (what the received text makes of the root) and verified (whether
    that is the root). Hashes are lower-case hex.

    Columns besides doc_id, source, lang, n_chars, text and ``received`` are ignored. Nulls are values of their own: a
    null source is the first one, and a null text differs from an empty one. Rows that share a doc_id stand in order of
    their hashes; equal rows are leaves as often as they occur. A single row is its own root. No documents, no rows.
    """
    changed = ~F.col(received).eqNullSafe(F.col("text"))
    leaves = documents.select("doc_id", "source", leaf_hash(F.col("text")).alias("leaf"), F.when(changed, leaf_hash(F.col(received))).alias("now"))
    leaves = materialise(spark, leaves, "merkle-leaves")
    leaves = numbered(spark, leaves, ["source"], ["doc_id", "leaf", "now"], "merkle-sorted").withColumnRenamed("first", "tree")

    run = leaves.groupBy("tree", F.expr(f"pos DIV {FAN_OUT}").alias("run"), "n").agg(
        F.min("part").alias("part"), F.array_sort(F.collect_list(F.struct("pos", "doc_id", "leaf", "now"))).alias("leaves"))
    run = run.withColumn("hashes", F.concat_ws("", "leaves.leaf")).withColumn("width", F.ceil(F.col("n") / FAN_OUT))
    alone = F.col("n") == 1  # a source's only leaf isn't hashed again
    runs = materialise(spark, run.withColumn("digest", F.when(alone, F.col("hashes")).otherwise(F.sha2("hashes", 256))), "merkle-runs")
    nodes = tree_nodes(spark, runs)

    def around(i: Column, inner: Column) -> Column:
        return F.concat(F.substring("hashes", F.lit(1), i * 64), inner, F.substring("hashes", i * 64 + 65, F.lit(64 * FAN_OUT)))

    now = F.transform("leaves", lambda x, i: F.when(alone, F.coalesce(x.now, x.leaf)).otherwise(F.sha2(around(i, F.coalesce(x.now, x.leaf)), 256)))
    runs = runs.withColumn("now", now).withColumn("distinct", F.array_distinct("now"))
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the climb has some rows for each run of leaves, however many these are
    try:
        start = runs.select("tree", "run", "part", F.transform("distinct", F.unhex).alias("folded"))
        steps = materialise(spark, spark.sql(CLIMB_SQL, runs=start, nodes=nodes), "merkle-climb")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    passed = F.transform(F.array_sort(F.collect_list(F.struct("step", "siblings"))), lambda x: F.lower(F.hex(x.siblings)))
    climbed = steps.groupBy("tree", "run").agg(F.concat_ws("", passed).alias("siblings"), *(F.max(c).alias(c) for c in ("folded", "subroot", "root")))

    found = runs.join(climbed, ["tree", "run"]).select(
        "hashes", "now", "distinct", "folded", "siblings", "subroot", "root", F.posexplode("leaves").alias("i", "own"))
    folded = F.lower(F.hex(F.element_at("folded", F.array_position("distinct", F.element_at("now", F.col("i") + 1)).cast("int"))))
    return found.select("own.doc_id", "own.leaf", "subroot", "root", F.sha2(F.concat(around(F.col("i"), F.lit("")), "siblings"), 256).alias("proof_sha256"),
                        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
