"""Connected components over a bipartite identity graph, by iterative min-label propagation.

Nodes are squashed names and six-character ID prefixes; an edge joins a name
and a prefix that co-occur on some row. Each round every node takes the
smallest label among itself and its neighbours (a join of the edge list with
the labels, then a grouped ``min`` with map-side combining); rounds stop when
no label changes; a shortcut step (each node also takes its label's label)
keeps the number of rounds low on long chains. Labels are checkpointed into the shared checkpoint folder
every round so lineage stays one round deep and a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillscope.operators.joins import spread_join
from drillscope.session import checkpoint_root


def _label(kind_rank: int, value_col: str) -> F.Column:
    return F.struct(F.lit(kind_rank).alias("r"), F.col(value_col).alias("v"))


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest label of each node's component.

    ``nodes``: (node, label) with a totally ordered label (here a struct);
    ``edges``: (src, dst) undirected node pairs. Returns (node, label).
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = nodes.select("node", "label").checkpoint()
    while True:
        # A node may have a great many neighbours, and a label as many nodes; both are spread over tasks.
        offered = (spread_join(both, labels.withColumnRenamed("node", "src"), ["src"], "dst", "inner")
                   .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        stepped = (labels.join(offered, "node", "left")
                   .select("node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
                           (F.col("offer") < F.col("label")).alias("changed")))
        # Shortcut: a node also takes its label's own label (still in the same component),
        # so long chains converge in a logarithmic number of rounds.
        jumps = stepped.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        nxt = (spread_join(stepped, jumps, ["label"], "node")
               .select("node", F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label"),
                       (F.col("changed") | F.coalesce(F.col("jump") < F.col("label"), F.lit(False))).alias("changed")))
        nxt = nxt.checkpoint()
        if nxt.where(F.col("changed")).limit(1).count() == 0:
            return nxt.select("node", "label")
        labels = nxt.select("node", "label")


def identity_components(rows: DataFrame) -> DataFrame:
    """Group every squashed name and ID prefix linked by co-occurring rows.

    ``rows`` has columns ``sname`` (squashed name) and ``pfx`` (ID prefix).
    A component is labelled by its smallest ID prefix, or, without any ID,
    by 'name:' plus its smallest name.
    """
    id_nodes = rows.where(F.col("pfx").isNotNull()).select(F.col("pfx").alias("v")).distinct() \
        .select(F.struct(F.lit(0).alias("r"), F.col("v")).alias("node"))
    name_nodes = rows.where(F.col("sname").isNotNull()).select(F.col("sname").alias("v")).distinct() \
        .select(F.struct(F.lit(1).alias("r"), F.col("v")).alias("node"))
    nodes = id_nodes.unionByName(name_nodes).withColumn("label", F.col("node"))
    edges = (rows.where(F.col("pfx").isNotNull() & F.col("sname").isNotNull())
             .select(_label(1, "sname").alias("src"), _label(0, "pfx").alias("dst")).distinct())
    comp = min_label_components(nodes, edges)
    return comp.select(
        F.when(F.col("node.r") == 0, F.lit("id")).otherwise(F.lit("name")).alias("node_kind"),
        F.col("node.v").alias("node"),
        F.when(F.col("label.r") == 0, F.col("label.v")).otherwise(F.concat(F.lit("name:"), F.col("label.v")))
        .alias("component"),
    )
