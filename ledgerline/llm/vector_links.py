"""Near-duplicate vectors of one label by exact cosine.

Equal vectors count as one that stands for all of them, so a vector with many copies is
compared once. The vectors of a label are dealt to cells around a few centres, and those of
a crowded cell again to centres of its own, until they make nodes of bounded size. Each node
holds a cover tree: nested levels whose radii halve. Two nodes are compared only if their
centres are no farther apart than both covering radii and the sought distance together, and
the same bound prunes pairs of subtrees while both trees are walked at once. What is left is
computed exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, local_roots
from ledgerline.sources.tables import ensure_checkpoint_dir

NODE_VECTORS = 1024
LEAF_VECTORS = 64
CENTRES = 64
DEALS = 3
SLACK = 1e-9


@dataclass
class Cover:
    """A subtree: its centre, the distance to its farthest member, and its members."""

    centre: int
    reach: float
    members: np.ndarray
    below: list["Cover"] = field(default_factory=list)


def _apart(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def cover_tree(x: np.ndarray, members: np.ndarray, radius: float = 1.0) -> Cover:
    """x: vectors of length one. Every child covers what lies within `radius` of its centre,
    and its own children within half of that."""
    centre = members[0]
    made = Cover(centre, float(_apart(x[members] @ x[centre]).max()), members)
    if len(members) > LEAF_VECTORS and made.reach > SLACK:
        left = members
        while len(left):
            near = _apart(x[left] @ x[left[0]]) <= radius
            near[0] = True
            made.below.append(cover_tree(x, left[near], radius / 2))
            left = left[~near]
    return made


def close_pairs(x: np.ndarray, y: np.ndarray, a: Cover, b: Cover, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a member of a and one of b whose cosine is `least` or more."""
    limit = float(_apart(np.array(least))) + SLACK
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def compare(p: np.ndarray, q: np.ndarray) -> None:
        i, j = np.nonzero(x[p] @ y[q].T >= least)
        found.append((p[i], q[j]))

    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        if not a.below and not b.below:
            compare(a.members, b.members)
            continue
        left, right = a.below or [a], b.below or [b]
        # Single vectors need no bound: they are compared at once.
        alone = [np.array([n.centre for n in side if len(n.members) == 1], dtype=np.int64) for side in (left, right)]
        compare(*alone)
        reach = [np.array([n.reach for n in side]) for side in (left, right)]
        centres = [np.array([n.centre for n in side]) for side in (left, right)]
        near = _apart(x[centres[0]] @ y[centres[1]].T) <= reach[0][:, None] + reach[1][None, :] + limit
        single = [np.array([len(n.members) == 1 for n in side]) for side in (left, right)]
        near &= ~(single[0][:, None] & single[1][None, :])
        waiting += [(left[i], right[j]) for i, j in zip(*np.nonzero(near))]
    return tuple(np.concatenate(z) for z in zip(*found))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_pylist()).astype(np.float64) if len(column) else np.zeros((0, 1))


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _scaled(vector: str) -> Column:
    """The vector divided by a power of two that brings its largest part near one: exact, and
    squares of very small or very large parts stay within a double's range."""
    largest = F.array_max(F.transform(vector, F.abs))
    power = F.greatest(F.lit(-1022), F.least(F.lit(1023), F.floor(F.log2(largest))))
    scale = F.pow(F.lit(2.0), power)
    return F.transform(vector, lambda v: v / scale)


def _dealt(vectors: DataFrame) -> DataFrame | None:
    """The vectors of the largest crowded cells in smaller cells, each around the nearest of
    up to CENTRES vectors of the old one; None if no cell is crowded. At most CENTRES squared
    vectors pass through the driver."""
    sizes = vectors.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > NODE_VECTORS)
    largest = sizes.orderBy(F.desc("n"), "cell").limit(CENTRES)
    ranked = vectors.join(F.broadcast(largest), "cell").withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64("vec_id"))))
    picked = ranked.where((F.col("rank") <= CENTRES) & (F.col("rank") <= F.ceil(F.col("n") / NODE_VECTORS))).select("cell", "vector").toArrow()
    if not picked.num_rows:
        return None
    by_cell: dict[int, list] = {}
    for cell, vector in zip(picked["cell"].to_pylist(), picked["vector"].to_pylist()):
        by_cell.setdefault(cell, []).append(vector)
    centres = vectors.sparkSession.sparkContext.broadcast({k: np.array(v) for k, v in by_cell.items()})

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            place = np.zeros(batch.num_rows, dtype=np.int64)
            for cell in np.intersect1d(cells, list(centres.value)):
                own = np.flatnonzero(cells == cell)
                place[own] = (_matrix(batch["vector"].take(pa.array(own))) @ centres.value[cell].T).argmax(axis=1)
            yield batch.append_column("place", pa.array(place))

    schema = vectors.withColumn("place", F.lit(0).cast("long")).schema
    return vectors.mapInArrow(nearest, schema).withColumn("cell", F.xxhash64("cell", "place")).drop("place")


def _nodes(vectors: DataFrame) -> DataFrame:
    """The vectors of each label in nodes of about NODE_VECTORS: label, node, ids, copies, data
    (the vectors of length one), centre and reach. A cell that is still crowded after DEALS
    deals is divided by a hash."""
    dealt = vectors.withColumn("cell", F.xxhash64("label"))
    for _ in range(DEALS):
        finer = _dealt(dealt)
        if finer is None:
            break
        dealt = finer
    counts = dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    spread = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / NODE_VECTORS))
    dealt = dealt.join(counts, "cell").withColumn("node", F.xxhash64("cell", spread))

    def gather(table: pa.Table) -> pa.Table:
        x = _matrix(table["vector"].combine_chunks())
        centre = x.mean(axis=0)
        reach = float(np.linalg.norm(x - centre, axis=1).max())
        row = {"label": table["label"][:1], "node": table["node"][:1], "ids": [table["vec_id"].to_numpy().tobytes()], "copies": [table["copies"].to_numpy().tobytes()], "data": [x.tobytes()], "centre": [centre], "reach": [reach]}
        return pa.table(row)

    schema = "label string, node long, ids binary, copies binary, data binary, centre array<double>, reach double"
    return dealt.select("vec_id", "label", "copies", "vector", "node").groupBy("node").applyInArrow(gather, schema)


def linked_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors of its label with a cosine of
    `least` or more), component_id (the smallest vec_id reachable over such links, its own
    included) and kept (it is its component's smallest).

    Needs the columns vec_id, embedding (an array of numbers) and label. Vectors of different
    lengths do not link. Vectors without a label, null and zero vectors, and those with a null
    or non-finite part link with nothing. vec_id names a vector: rows that repeat one count
    once and come back as often as they came.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    source = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    usable = source.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable("vector"))
    # From here on a label stands for the vectors of one label and one length.
    label = F.concat_ws(":", F.size("v.vector"), F.col("v.label").cast("string")).alias("label")
    unit = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", label, _scaled("v.vector").alias("vector")).withColumn("norm", norm)
    unit = unit.select("vec_id", "label", F.transform("vector", lambda v: v / F.col("norm")).alias("vector"))
    # Two hashes, 128 bits together, tell equal vectors of one label.
    twins = ["twin", "twin_check"]
    unit = unit.withColumns({"twin": F.xxhash64("vector", "label"), "twin_check": F.xxhash64(F.lit(1), "label", "vector")}).checkpoint()
    groups = unit.groupBy(*twins).agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    nodes = _nodes(unit.drop(*twins).join(groups.select(F.col("first").alias("vec_id"), "copies"), "vec_id")).checkpoint()

    outline = nodes.select("label", "node", "centre", "reach")
    other = outline.select("label", F.col("node").alias("other"), F.col("centre").alias("other_centre"), F.col("reach").alias("other_reach"))
    apart = F.sqrt(F.aggregate(F.zip_with("centre", "other_centre", lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda total, v: total + v))
    limit = float(_apart(np.array(least))) + SLACK
    pairs = outline.join(other, "label").where((F.col("node") <= F.col("other")) & (apart <= F.col("reach") + F.col("other_reach") + limit)).select("node", "other")
    held = ["ids", "copies", "data"]
    left = nodes.select("node", *held)
    right = nodes.select(F.col("node").alias("other"), *(F.col(c).alias(f"other_{c}") for c in held))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                node, other, data, other_data = (batch[x][row].as_py() for x in ("node", "other", "data", "other_data"))
                p, q, n, m = (np.frombuffer(batch[x][row].as_py(), np.int64) for x in ("ids", "other_ids", "copies", "other_copies"))
                x, y = np.frombuffer(data).reshape(len(p), -1), np.frombuffer(other_data).reshape(len(q), -1)
                a = cover_tree(x, np.arange(len(p)))
                i, j = close_pairs(x, y, a, a if node == other else cover_tree(y, np.arange(len(q))), least)
                if node == other:
                    i, j, q, m = i[i < j], j[i < j], q[:0], m[:0]
                else:
                    j = j + len(p)
                every, copies = np.concatenate([p, q]), np.concatenate([n, m])
                count = np.bincount(np.concatenate([i, j]), copies[np.concatenate([j, i])], len(every)).astype(np.int64)
                some = np.flatnonzero(count)
                yield pa.RecordBatch.from_arrays([pa.array(every[some]), pa.array(count[some]), pa.array(every[local_roots(i, j, len(every))[some]])], ["vec_id", "n_links", "root"])

    matched = pairs.join(left, "node").join(right, "other")
    links = matched.mapInArrow(compare, "vec_id long, n_links long, root long").checkpoint()
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")).withColumnRenamed("vec_id", "first")
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first")
    linked = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    groups = groups.join(counts, "first", "left").join(components, "first", "left").select(*twins, linked.alias("n_links"), F.coalesce("component", "first").alias("component"))
    found = unit.select("vec_id", *twins).join(groups, twins).drop(*twins)
    component = F.coalesce("component", "vec_id")
    return (
        source.select("vec_id")
        .join(found, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
    )
