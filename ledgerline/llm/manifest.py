"""A manifest that proves what a dataset holds: a Merkle tree over all of its rows.

Every row has a digest, its leaf. Leaves are grouped (by language, say) and put in order;
every eight consecutive digests are hashed into one until each group has a single digest
left, its subroot, and the subroots are hashed into one root in the same way. Whoever knows
the root can check one row with the digests beside its path, without the other rows.

The tree is stored as records from a digest to its children. To prove rows, their requests
go down from the root together: at each node the digits of the wanted rows' places select
children, the digests of the others are collected, and so one path serves all rows below
it. Turned round, the collected segments lead from a row up to the root.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import ensure_checkpoint_dir

FAN = 8
NODE = "tree int, height int, place long, digest string, children array<string>"
#: Places have 63 bits, of which every level takes three.
MOST_LEVELS = 21


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over all values: the length in bytes, a colon and the value as text, or `-`
    for null, so that no two different rows are written alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass
class Manifest:
    """Where a manifest is stored. Its folder holds `leaves` (tree, height, place and the
    columns given), `nodes` and `top_nodes` (records by level) and `subroots`."""

    spark: SparkSession
    folder: str
    levels: int
    top_levels: int
    root: str | None

    def leaves(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/leaves")


def _height(n: Column) -> Column:
    """How often n digests are hashed by eights until one is left."""
    return sum((F.when(n > FAN**k, 1).otherwise(0) for k in range(MOST_LEVELS)), F.lit(0)).cast("int")


def _in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds tree (the number of the row's group), height and place (the row's number in it).

    Rows are sorted into range partitions and numbered there; the counts of the partitions
    then tell what comes before each. One task sees a row for each group and partition."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.drop("tree", "height", "place")
    keys = [F.col(c).alias(f"key{k}") for k, c in enumerate(order)]
    given = rows.select(F.col(group).alias("of"), *keys, F.monotonically_increasing_id().alias("given"), F.struct(*rows.columns).alias("row")).checkpoint()
    sort = ["of", *[f"key{k}" for k in range(len(order))], "given"]
    numbered = given.repartitionByRange(*sort).sortWithinPartitions(*sort).select("of", F.monotonically_increasing_id().alias("at"), "row").checkpoint()
    part = F.shiftright("at", 33)
    runs = numbered.groupBy(part.alias("part"), "of").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy("of").orderBy("part")
    starts = runs.select(
        "part",
        F.col("of").alias("its_group"),
        (F.coalesce(F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first")).alias("shift"),
        _height(F.sum("n").over(Window.partitionBy("of"))).alias("height"),
        (F.dense_rank().over(Window.orderBy("of")) - 1).alias("tree"),
    )
    own = F.col("of").eqNullSafe(F.col("its_group")) & (part == F.col("part"))
    return numbered.join(starts, own).select("tree", "height", (F.col("at") + F.col("shift")).alias("place"), "row.*")


def _folded(nodes: DataFrame, levels: int, folder: str) -> DataFrame:
    """Stores the records of every level and returns each tree's last digest."""
    tops = nodes.where("height = 0").select("tree", "height", "digest")
    for level in range(1, levels + 1):
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"])
        runs = nodes.where(F.col("height") >= level).groupBy("tree", "height", F.shiftright("place", 3).alias("place")).agg(children.alias("children"))
        runs.select("tree", "height", "place", F.sha2(F.concat_ws("", "children"), 256).alias("digest"), "children").write.parquet(f"{folder}/level={level}")
        nodes = nodes.sparkSession.read.schema(NODE).parquet(f"{folder}/level={level}")
        tops = tops.union(nodes.where(F.col("height") == level).select("tree", "height", "digest"))
    return tops


def write_manifest(rows: DataFrame, folder: str, group: str, order: list[str]) -> Manifest:
    """Stores a manifest in a new folder. rows: the column digest, the group and order
    columns, and any others, which stay with the leaves.

    Groups are in the order of their names, nulls first, and rows in that of the order
    columns; rows that are equal in these keep the order in which they came. Null digests are
    not allowed. Columns named tree, height or place are replaced. An empty table has no root.
    """
    spark, folder = rows.sparkSession, folder.rstrip("/")
    _in_order(rows, group, order).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves").select("tree", "height", "place", "digest")
    levels, trees = leaves.agg(F.coalesce(F.max("height"), F.lit(0)), F.coalesce(F.max("tree") + 1, F.lit(0))).first()
    _folded(leaves, levels, f"{folder}/nodes").write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")
    top_levels = next(k for k in range(MOST_LEVELS) if trees <= FAN**k)
    one_tree = subroots.select(F.lit(0).alias("tree"), F.lit(top_levels).alias("height"), F.col("tree").cast("long").alias("place"), "digest")
    root = _folded(one_tree, top_levels, f"{folder}/top_nodes").first()
    return Manifest(spark, folder, levels, top_levels, root and root["digest"])


def _segment(children: Column, digit: Column) -> Column:
    """The digests to the left and to the right of a selected child."""
    left = F.concat_ws("", F.slice(children, F.lit(1), digit))
    return F.struct(left.alias("left"), F.concat_ws("", F.slice(children, digit + 2, F.lit(FAN))).alias("right"))


def _descended(spark: SparkSession, folder: str, levels: int, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """starts: tree, height, digest, path and others; requests: tree, place and request (a
    struct). Returns each request with the digest at its place, its path and the others."""
    others = [c for c in starts.columns if c not in ("height", "digest", "path")]
    nothing = F.lit(None).cast(requests.schema["request"].dataType)
    wanted = [requests]
    for _ in range(levels - 1):
        wanted.append(wanted[-1].select("tree", F.shiftright("place", 3).alias("place")).distinct().withColumn("request", nothing))
    done = starts.where("height = 0").join(requests.drop("place"), "tree").select(*others, "digest", "path", "request")
    walk = None
    for level in range(levels, 0, -1):
        begun = starts.where(F.col("height") == level).select(*others, F.lit(0).cast("long").alias("place"), "digest", "path")
        walk = begun if walk is None else walk.union(begun)
        digit = F.col("place").bitwiseAND(FAN - 1).cast("int").alias("digit")
        selected = wanted[level - 1].groupBy("tree", F.shiftright("place", 3).alias("place")).agg(F.collect_list(F.struct(digit, "request")).alias("selected"))
        records = spark.read.schema(NODE).parquet(f"{folder}/level={level}").groupBy("digest").agg(F.first("children").alias("children"))
        below = walk.join(records, "digest").join(selected, ["tree", "place"]).select(*others, "place", "path", "children", F.explode("selected").alias("one"))
        picked = F.col("one.digit")
        walk = below.select(
            *others,
            (F.col("place") * FAN + picked).alias("place"),
            F.get("children", picked).alias("digest"),
            F.concat("path", F.array(_segment(F.col("children"), picked))).alias("path"),
            F.col("one.request").alias("request"),
        )
        if level > 1:
            walk = walk.drop("request")
    return done if walk is None else done.union(walk.select(done.columns))


def proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """requests: rows of the manifest's leaves (tree, height, place) with any other columns.
    Returns these others with leaf and subroot (the stored digests) and path: from the row up
    to the root, the digests to the left and to the right at every level, as hex text."""
    spark, folder = manifest.spark, manifest.folder
    own = [c for c in requests.columns if c not in ("tree", "height", "place", "leaf", "subroot", "path")]
    subroots = spark.read.parquet(f"{folder}/subroots")
    top = spark.range(1).select(F.lit(0).alias("tree"), F.lit(manifest.top_levels).alias("height"), F.lit(manifest.root).alias("digest"), F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("path"))
    trees = requests.select("tree").distinct().join(subroots, "tree").select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place"), F.struct("tree", "height").alias("request"))
    starts = _descended(spark, f"{folder}/top_nodes", manifest.top_levels, top, trees).select("request.*", "digest", F.col("digest").alias("subroot"), "path")
    found = _descended(spark, f"{folder}/nodes", manifest.levels, starts, requests.select("tree", "place", F.struct(*own).alias("request")))
    return found.select("request.*", F.col("digest").alias("leaf"), "subroot", F.reverse("path").alias("path"))


def folded_up(digest: Column, path: Column) -> Column:
    """The root that a row of this digest would give with the path of its proof."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest over all digests of a path, from the row up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["left"], step["right"]))), 256)
