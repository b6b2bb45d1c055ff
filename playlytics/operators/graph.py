"""Graph algorithms as iterated joins: connected components, and artist centrality.

Listener-item edges are worked on directly and never expanded to item-item or
listener-listener pairs, which would emit every pair within a listener or an
item. The state after each round is checkpointed to the session's checkpoint
folder, so the plan does not grow with the rounds and a lost executor recomputes
one round, not all of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.operators.joins import join_lookup
from playlytics.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node of its component, from edges ``(a, b)``.

    Rounds alternate two steps that keep components as they are. First every
    node hands its larger neighbours to the smallest node it knows, then its
    smaller ones. Each component folds into a star around its smallest node, a
    chain of n nodes in about log n rounds. Minima are combined before the
    shuffle, so a node with a third of all edges sends one row from each task.
    Nodes whose only edge leads to themselves are their own component; edges
    with a null end are passed over.
    """
    ends = edges.toDF("a", "b").dropna()
    alone = ends.filter("a = b").select(F.col("a").alias("node"))
    edges, before = _cut(_downward(ends)), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        handed = both.filter("b > a").join(least, "a").select("b", F.least("a", "least").alias("to"))
        larger = _downward(handed.toDF("a", "b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        handed = larger.join(least, "a").select("b", "least").union(least.select("a", "least"))
        edges = _cut(_downward(handed.toDF("a", "b")))
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select("b").union(alone.join(edges, alone["node"] == edges["a"], "left_anti")).distinct()
    return labels.union(roots.toDF("node").withColumn("component", F.col("node")))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end, without loops."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph, labelled by their smallest ``left`` id.

    Returns one row per ``left`` vertex with ``component``. Left vertices that
    share a right one are linked through the smallest of them.
    """
    edges = _cut(edges.select(left, right).dropna().distinct())
    smallest = edges.groupBy(right).agg(F.min(left).alias("smallest"))
    links = edges.join(smallest, right).select(left, "smallest").distinct()
    return connected_components(links).withColumnRenamed("node", left)


def coplay_pagerank(pairs: DataFrame, user: str, item: str, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """PageRank of items in the graph where two items are linked by each listener of both.

    The link weight ``w(a, b)`` is the number of listeners who played both
    ``a`` and ``b`` (``a != b``), and item ``a`` spreads its rank over its
    links in proportion to weight. With ``W(a) = sum_b w(a, b)``, the rank
    that reaches ``b`` is ``sum over listeners u of b of S(u) - deg(b) r(b) /
    W(b)``, where ``S(u)`` sums ``r(a) / W(a)`` over the items of ``u``. So a
    round is two joins and two grouped sums over the listener-item pairs.
    Items with no links spread their rank evenly over all items, which comes to
    the same as leaving that rank out and scaling the sum to 1 at the end.

    Links have no direction, so each round can also lean on the one before it
    (Chebyshev's recurrence), which takes about a quarter of the rounds of plain
    propagation. Rounds go on until the ranks move by less than ``tol`` in sum.

    Returns ``item, listeners, pagerank`` with ranks summing to 1.
    """
    pairs = pairs.select(user, item).distinct()
    degree = pairs.groupBy(user).agg(F.count(F.lit(1)).alias("_deg"))
    linked = _cut(pairs.join(degree, user))
    items = linked.groupBy(item).agg(
        F.count(F.lit(1)).alias("listeners"), F.sum(F.col("_deg") - 1).cast("double").alias("_out")
    )
    linked = _cut(linked.filter("_deg > 1").select(user, item).repartition(user))
    ranks = items.withColumn("pagerank", F.lit(0.0)).withColumn("_old", F.lit(0.0))
    ranks, lean, moved = _cut(ranks), 1.0, None
    n = ranks.count()
    while n and (moved is None or moved >= tol):
        spread = F.coalesce(F.try_divide(F.col("pagerank"), F.col("_out")), F.lit(0.0))
        share = ranks.filter("_out > 0").select(item, spread.alias("_share"))
        shares = join_lookup(linked, share, item, "inner")
        per_user = shares.groupBy(user).agg(F.sum("_share").alias("_s"))
        received = linked.join(per_user, user).groupBy(item).agg(F.sum("_s").alias("_in"))
        arrived = F.coalesce(F.col("_in"), F.lit(0.0)) - F.col("listeners") * spread
        linkless = F.col("_out") == 0
        step = F.lit((1.0 - damping) / n) + damping * F.when(linkless, 0.0).otherwise(arrived)
        leaned = lean * (step - F.col("_old")) + F.col("_old")
        ranks = _cut(
            ranks.join(received, item, "left").select(
                item, "listeners", "_out", leaned.alias("pagerank"), F.col("pagerank").alias("_old")
            )
        )
        moved = ranks.agg(F.sum(F.abs(F.col("pagerank") - F.col("_old")))).first()[0]
        lean = 1.0 / (1.0 - damping**2 * lean / 4.0) if lean != 1.0 else 2.0 / (2.0 - damping**2)
    total = ranks.agg(F.sum("pagerank")).first()[0]
    return ranks.select(item, "listeners", (F.col("pagerank") / F.lit(total)).alias("pagerank"))
