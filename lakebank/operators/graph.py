"""Graph algorithms on edge DataFrames, iterated with joins and aggregates.

Every iteration is a handful of shuffles over the edge and node tables.  State
is written to the cluster's shared folder at each step or every few steps, so
lineage stays short and a lost executor costs at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebank.session import run_dir, shared_dir

CHECKPOINT_EVERY = 5


def _persist(df: DataFrame, iteration: int) -> DataFrame:
    if iteration % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    df = df.cache()
    df.count()
    return df


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component, tamanho): each node's component is the least node reachable from it, with its size.

    Min-label propagation with pointer jumping: a node takes the least label
    among itself and its neighbours, then the label of its label.  Jumping
    halves distances, so rounds grow with the log of the component diameter.

    Each step is written to a table and read again.  Both sides of every join
    are then shuffled for that join alone, so adaptive execution can split the
    rows of a hub or of a label that most nodes share over many tasks.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = stored(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
                    .select("node", F.least("node", "label").alias("label")), "labels-0")
    rounds = 0
    while True:
        rounds += 1
        pushed = both.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        own = labels.select("node", "label", F.col("label").alias("old"))
        step = stored(own.unionByName(pushed, allowMissingColumns=True).groupBy("node")
                      .agg(F.min("label").alias("label"), F.min("old").alias("old")), f"pushed-{rounds}")
        parents = step.where(F.col("label") < F.col("node")).select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = stored(step.join(parents, "label", "left")
                        .select("node", F.coalesce("next", "label").alias("label"), "old"), f"labels-{rounds}")
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            break
    sizes = stored(labels.groupBy("label").agg(F.count(F.lit(1)).alias("tamanho")), "sizes")
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "tamanho")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             tol: float = 1e-5, max_iter: int = 300) -> DataFrame:
    """(node, rank) at the PageRank fixed point over distinct directed edges.

    Rank mass of nodes without out-edges is spread evenly over all nodes, so
    ranks sum to 1.  Iterates until the largest relative change is below ``tol``
    and fails if that takes more than ``max_iter`` rounds.

    Edges are dealt to tasks by their origin once.  Each round sends the ranks
    to them through a shuffle, never through the driver, whose memory doesn't
    grow with the graph.
    """
    e = (edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
         .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).distinct())
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = e.join(out_deg.hint("merge"), "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")).checkpoint(eager=True)
    nodes = (e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
             .join(out_deg.select(F.col("src").alias("node"), F.lit(True).alias("has_out")).hint("merge"), "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    weighted = weighted.repartition(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "src").persist()
    ranks = _persist(nodes.withColumn("rank", F.lit(1.0 / n)), 0)
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    for it in range(1, max_iter + 1):
        contrib = (weighted.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.withColumnRenamed("rank", "old").join(contrib.hint("merge"), "node", "left")
               .select("node", "has_out", "old", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank")))
        new = _persist(new, it)
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        ranks.unpersist()
        ranks = new.select("node", "has_out", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")
    ranked = ranks.select("node", "rank").checkpoint(eager=True)
    ranks.unpersist()
    weighted.unpersist()
    return ranked
