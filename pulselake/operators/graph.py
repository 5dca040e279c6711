"""Care networks: connected components of the patient-caregiver graph.

Components are found with the alternating large-star / small-star edge
rewriting of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), which converges in O(log² n) rounds whatever the graph's
diameter.  Each round is a few aggregates and joins over the edge list:

* large-star: every node links its larger neighbours to the smallest node of
  its neighbourhood;
* small-star: every node links itself and its smaller neighbours to the
  smallest of them.

Per-node minima are partial aggregates and the joins are equi-joins on the
node, which adaptive execution splits when a hub (a caregiver with a large
share of the patients) skews them.  The edge list is checkpointed to the
cluster's checkpoint folder every round so the lineage stays short.  At the
fixed point every component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.session import checkpoint_dir

MAX_ROUNDS = 100


def _canonical(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("lo") != F.col("hi"))
            .select(F.least("lo", "hi").alias("lo"), F.greatest("lo", "hi").alias("hi")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("lo").alias("n"), F.col("hi").alias("nb")).unionByName(
        edges.select(F.col("hi").alias("n"), F.col("lo").alias("nb")))
    smallest = both.groupBy("n").agg(F.least(F.min("nb"), F.col("n")).alias("m"))
    # Every edge (u, v) with u < v is re-pointed from u to the smallest node around u.
    return _canonical(edges.join(smallest, edges.lo == smallest.n).select(F.col("m").alias("lo"), "hi"))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy(F.col("hi").alias("n")).agg(F.min("lo").alias("m"))
    linked = edges.join(smallest, edges.hi == smallest.n)
    return _canonical(linked.select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
                      .unionByName(linked.select(F.col("m").alias("lo"), F.col("n").alias("hi"))))


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge lists are equal: one full outer join, looking for an unmatched edge."""
    left = a.withColumn("_a", F.lit(True))
    right = b.withColumn("_b", F.lit(True))
    unmatched = left.join(right, ["lo", "hi"], "full_outer").where(F.col("_a").isNull() | F.col("_b").isNull())
    return unmatched.isEmpty()


def component_labels(spark: SparkSession, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Map every node of an undirected edge list (columns lo, hi) to the smallest node of its component."""
    checkpoint_dir(spark)
    current = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        if _same_edges(current, nxt):
            current = nxt
            break
        current = nxt
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    both = current.select(F.col("lo").alias("node"), F.col("lo").alias("label")).unionByName(
        current.select(F.col("hi").alias("node"), F.col("lo").alias("label")))
    return both.groupBy("node").agg(F.min("label").alias("label"))


def caregiver_components(spark: SparkSession, mappings: DataFrame) -> DataFrame:
    """One row per patient or caregiver: its kind, its component (smallest node ID) and the component's size."""
    users = mappings.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("node_id")).distinct()
    carers = (mappings.where(F.col("caregiver_id").isNotNull())
              .select(F.col("caregiver_id").alias("node_id")).distinct())
    nodes = (users.withColumn("node_kind", F.lit("user"))
             .unionByName(carers.withColumn("node_kind", F.lit("caregiver"))))
    edges = (mappings.where(F.col("user_id").isNotNull() & F.col("caregiver_id").isNotNull())
             .select(F.col("user_id").alias("lo"), F.col("caregiver_id").alias("hi")))
    labels = component_labels(spark, edges)
    labelled = (nodes.join(labels, nodes.node_id == labels.node, "left")
                .select("node_id", "node_kind", F.coalesce("label", "node_id").alias("component_id")))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("node_id", "node_kind", "component_id", "component_size")


CAREGIVER_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT user_id AS a, caregiver_id AS b FROM user_caregiver_mapping
  WHERE user_id IS NOT NULL AND caregiver_id IS NOT NULL
  UNION SELECT caregiver_id, user_id FROM user_caregiver_mapping
  WHERE user_id IS NOT NULL AND caregiver_id IS NOT NULL),
n AS (SELECT user_id AS node, 'user' AS kind FROM user_caregiver_mapping WHERE user_id IS NOT NULL
      UNION SELECT caregiver_id, 'caregiver' FROM user_caregiver_mapping WHERE caregiver_id IS NOT NULL),
r(node, reach) AS (SELECT node, node FROM n UNION SELECT r.node, e.b FROM r JOIN e ON r.reach = e.a),
c AS (SELECT node, MIN(reach) AS comp FROM r GROUP BY node)
SELECT n.node AS node_id, n.kind AS node_kind, c.comp AS component_id,
       COUNT(*) OVER (PARTITION BY c.comp) AS component_size
FROM n JOIN c USING (node)
"""
