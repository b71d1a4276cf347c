"""Near copies among embedding vectors, by cosine within each label.

Spherical k-means deals the vectors into cells, and cosines are taken block by
block within a cell. A link across a border is not lost: linked unit vectors are
at most sqrt(2 - 2 * threshold) apart, so the partner of a vector can only be
nearest to centroids about as close to it as its own. The vector is a guest in
those cells. Only links and sums leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from drillscope.llm.links import components, spanning_edges
from drillscope.llm.texts import tidy
from drillscope.operators.joins import spread_join
from drillscope.session import materialize

#: Vectors of a block, of which one task compares two at a time.
BLOCK = 2048
#: Room for rounding errors in the bound.
SLACK = 1e-6


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Scaled to length 1, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, steps: int = 8, seed: int = 0) -> np.ndarray:
    """Unit centroids of unit vectors; a cell that runs empty starts again at some vector."""
    chosen = np.random.default_rng(seed)
    centres = vectors[chosen.permutation(len(vectors))[:cells]]
    for _ in range(steps):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1)
        empty = length < 1e-9
        sums[empty], length[empty] = vectors[chosen.integers(len(vectors), size=empty.sum())], 1
        centres = sums / length[:, None]
    return centres


def _deal(centres: dict[int, np.ndarray], threshold: float):
    """A row for the own cell of each vector and for the lower cells where it is a guest."""
    reach = np.sqrt(2 - 2 * threshold) + SLACK

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for dims in np.unique(size):
                part = batch.filter(pa.array(size == dims))
                middle = centres[int(dims)]
                between = np.sqrt(np.maximum(0, 2 - 2 * middle @ middle.T))
                for i in range(0, len(part), BLOCK):
                    rows = part.slice(i, BLOCK)
                    near = _units(_matrix(rows.column("vector"), dims)) @ middle.T
                    own = near.argmax(1)
                    visits = near[np.arange(len(own)), own][:, None] - near <= reach * between[own] + SLACK
                    visits &= np.arange(len(middle)) <= own[:, None]
                    row, cell = np.nonzero(visits)
                    out = rows.take(pa.array(row))
                    yield pa.record_batch([*out.columns, pa.array(cell, pa.int32()), pa.array(cell != own[row])],
                                          names=[*out.schema.names, "cell", "guest"])

    return deal


def _link_blocks(threshold: float):
    """Links of one pair of blocks of a cell: copies linked to each vector, and edges that connect them."""
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, own = (table.column(c).to_numpy() for c in ("node", "copies", "own"))
        guest = table.column("guest").to_numpy()
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        units = _units(_matrix(table.column("vector").chunk(0), table.column("size")[0].as_py()))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        row, column = np.nonzero(units[left] @ units[right].T >= threshold)
        a, b = left[row], right[column]
        once = ~(guest[a] & guest[b]) & ((node[a] < node[b]) | (i != j))  # two guests meet in another cell
        a, b = a[once], b[once]
        links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        end, root = spanning_edges(node[a], node[b])
        some = np.flatnonzero(links)
        return pa.table({"node": np.concatenate([node[some], end]), "links": np.concatenate([links[some].astype(np.int64), np.zeros(len(end), np.int64)]),
                         "root": pa.array([None] * len(some) + root.tolist(), pa.int64())})

    return link


def _marks(vector: str) -> list[Column]:
    """128 bits that tell vectors apart; negative zeros count as zeros."""
    plain = F.transform(vector, lambda x: x + F.lit(0.0))
    return [F.xxhash64(plain).alias("mark0"), F.xxhash64(F.lit(1), plain).alias("mark1")]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = 0.98, cells: int | None = None, sample: int = 20_000) -> DataFrame:
    """(vec, links, component, kept) for every row.

    ``links`` counts the other rows with the same label and a cosine of ``threshold`` or more,
    ``component`` is the smallest id that links reach, and the row of that id is ``kept``.
    Vectors that are null, zero or hold a null or non-finite component, and rows without a label
    or an id, have no link; so have vectors of different sizes. Repeated rows link with each other.

    Centroids are fitted on ``sample`` vectors at most; every vector is compared. ``cells``
    defaults to a number that grows with the square root of the rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    limit = F.lit(float("inf"))
    sound = (F.col("vec").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)))
    # Copies of a vector are one node, named by the smallest id.
    nodes = materialize(rows.where(sound).groupBy("label", "vector").agg(F.min("vec").alias("node"), F.count("*").alias("copies"))
                        .withColumn("size", F.size("vector")))
    count = nodes.count()
    fitted = nodes.orderBy(F.xxhash64("node")).limit(sample).select("vector", "size").toArrow().combine_chunks()
    centres = {}
    for dims in {r["size"] for r in nodes.select("size").distinct().toLocalIterator()}:
        own = fitted.filter(pc.equal(fitted.column("size"), dims)).column("vector").combine_chunks()
        known = _units(_matrix(own, dims)) if len(own) else np.eye(1, dims)
        centres[dims] = spherical_kmeans(known, min(len(known), cells or 1 + int(count ** 0.5) // 16))

    schema = StructType([*nodes.schema.fields, StructField("cell", IntegerType()), StructField("guest", BooleanType())])
    dealt = nodes.mapInArrow(tidy(_deal(centres, threshold)), schema)
    group = ["label", "size", "cell"]
    blocks = F.ceil(F.count("*").over(Window.partitionBy(*group)) / BLOCK)
    dealt = dealt.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = materialize(pairs.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", "blocks")
                        .groupBy(*group, "i", "j").applyInArrow(_link_blocks(threshold), "node long, links long, root long"))
    linked = components(found.where("root is not null").select(F.col("node").alias("a"), F.col("root").alias("b")))
    sums = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (nodes.join(sums, "node", "left").join(linked, "node", "left")
             .select("label", *_marks("vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    # Copies find their node by two hashes of the vector, a few of them in each task.
    marked = rows.select("vec", "label", *[F.when(sound, m).alias(f"mark{i}") for i, m in enumerate(_marks("vector"))])
    return (spread_join(marked, named, ["label", "mark0", "mark1"], "vec")
            .select("vec", F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("component", "vec").alias("component"))
            .withColumn("kept", F.col("vec").eqNullSafe(F.col("component"))))
