"""Graph algorithms expressed as DataFrame iterations.

No algorithm here materialises the pairs of members within a group (a race or a
team entry), whose number grows with the square of the group's size: the
teammate graph links each member to one member of its group, and the head-to-head
PageRank sums a race's contributions with window functions over finishing positions. Each iteration's result is materialised
with ``checkpoint()``, which cuts the lineage in the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Components of the graph whose edges are the rows of ``links``.

    Returns (node, component_id) for every node on an edge between two different
    nodes; component_id is the smallest node reachable. Every turn moves each
    node onto the neighbour (or itself) that is least in a hash order new to the
    turn, and contracts the edges. At least one node of each component disappears
    per turn, and about half of them on average, so long chains need few turns.
    Null ends are no edges.
    """
    edges = (links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
             .distinct().checkpoint())
    moves = []
    while not edges.isEmpty():
        order = F.struct(F.xxhash64("other", F.lit(len(moves))).alias("h"), F.col("other"))
        own = F.struct(F.xxhash64("node", F.lit(len(moves))).alias("h"), F.col("node").alias("other"))
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        moved = (ends.groupBy("node").agg(F.min(order).alias("least"))
                 .select("node", F.least("least", own)["other"].alias("to")).checkpoint())
        moves.append(moved)
        edges = (edges.join(moved.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
                 .join(moved.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
                 .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b")
                 .distinct().checkpoint())
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("node").alias("to"), F.col("to").alias("last"))
        found = (moves.pop().join(later, "to", "left")
                 .select("node", F.coalesce("last", "to").alias("to")))
    found = found.checkpoint()
    smallest = found.groupBy("to").agg(F.min("node").alias("component_id"))
    return found.join(smallest, "to").select("node", "component_id")


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str,
                         group: str) -> DataFrame:
    """Connected components of nodes linked by shared groups.

    ``nodes`` lists every node (one column ``node``); ``memberships`` holds
    (node, group) pairs. Returns (node, component_id, component_size) where
    component_id is the smallest node reachable, the node itself when it shares
    no group. A group of n members adds n links, each to its smallest member.
    """
    members = (memberships.where(F.col(node).isNotNull() & F.col(group).isNotNull())
               .select(F.col(node).alias("member"), F.col(group).alias("shared")))
    first = members.groupBy("shared").agg(F.min("member").alias("first"))
    linked = link_components(members.join(first, "shared"), "member", "first")
    labels = (nodes.select(node).distinct()
              .join(linked.withColumnRenamed("node", node), node, "left")
              .select(node, F.coalesce("component_id", node).alias("component_id")).checkpoint())
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(node, "component_id", "component_size")


def head_to_head_pagerank(finishes: DataFrame, damping: float = 0.85,
                          tolerance: float = 1e-11) -> DataFrame:
    """PageRank over finishing-order defeats.

    ``finishes`` holds (race_id, driver_id, position) rows. In every race, each
    row gives one unit of weight to every row of another driver with a better
    (smaller) position. Scores solve
    s = (1 - d)/N + d (sum_u s_u w_uv / W_u + sum_{u: W_u = 0} s_u / N)
    and sum to 1. Each pass shrinks the error by the damping factor, so passes go on
    until no score changes by more than ``tolerance``. Returns (driver_id, score).
    """
    spark = finishes.sparkSession
    rows = (finishes.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
                           & F.col("position").isNotNull())
            .select("race_id", "driver_id", "position"))
    nodes = rows.select("driver_id").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "driver_id long, score double")
    ahead = (Window.partitionBy("race_id").orderBy("position")
             .rangeBetween(Window.unboundedPreceding, -1))
    ahead_self = (Window.partitionBy("race_id", "driver_id").orderBy("position")
                  .rangeBetween(Window.unboundedPreceding, -1))
    # Rows of one race stay in one partition for all iterations; a race is bounded
    # by its field.
    rows = (rows.repartition("race_id")
            .withColumn("__beats", F.count(F.lit(1)).over(ahead)
                        - F.count(F.lit(1)).over(ahead_self))
            .checkpoint())
    out_weight = rows.groupBy("driver_id").agg(F.sum("__beats").alias("__w"))
    nodes = nodes.join(out_weight, "driver_id", "left").select(
        "driver_id", F.coalesce("__w", F.lit(0)).cast("double").alias("__w")).checkpoint()
    behind = (Window.partitionBy("race_id").orderBy("position")
              .rangeBetween(1, Window.unboundedFollowing))
    behind_self = (Window.partitionBy("race_id", "driver_id").orderBy("position")
                   .rangeBetween(1, Window.unboundedFollowing))
    scores = nodes.select("driver_id", "__w", F.lit(1.0 / n).alias("score")).checkpoint()
    while True:
        dangling = scores.where(F.col("__w") == 0).agg(F.sum("score")).collect()[0][0] or 0.0
        share = scores.select("driver_id", F.when(F.col("__w") > 0, F.col("score") / F.col("__w"))
                              .otherwise(0.0).alias("__x"))
        flows = (rows.join(share, "driver_id")
                 .select("driver_id", (F.coalesce(F.sum("__x").over(behind), F.lit(0.0))
                                       - F.coalesce(F.sum("__x").over(behind_self), F.lit(0.0)))
                         .alias("__in")))
        inflow = flows.groupBy("driver_id").agg(F.sum("__in").alias("__in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (scores.join(inflow, "driver_id", "left")
               .select("driver_id", "__w", "score",
                       (F.lit(base) + damping * F.coalesce("__in", F.lit(0.0))).alias("__next"))
               .checkpoint())
        change = new.agg(F.max(F.abs(F.col("__next") - F.col("score")) / F.col("__next"))) \
            .collect()[0][0]
        scores = new.select("driver_id", "__w", F.col("__next").alias("score"))
        if change < tolerance:
            break
    return scores.select("driver_id", "score")


def plackett_luce_strengths(orders: DataFrame, group: str = "season", prior: float = 1.0,
                            tolerance: float = 1e-6) -> DataFrame:
    """Latent strengths from full finishing orders, fitted separately per ``group``.

    ``orders`` holds (group, race_id, driver_id, place) with places 1..n per race.
    Under the Plackett-Luce model a race's order has probability
    prod_j s_(j) / sum_{k >= j} s_(k). The strengths maximise that likelihood under
    a weak Gamma(1 + prior, prior) prior, so a driver who is always last keeps a
    finite strength, and are scaled to mean 1 per group. Each iteration is the
    minorise-maximise update s_i = (wins_i + prior) / (sum over the stages i took
    part in of 1 / stage total + prior), where the stage totals are running sums
    over a race's places. Returns (group, driver_id, strength).
    """
    spark = orders.sparkSession
    rows = orders.select(group, "race_id", "driver_id", "place").repartition("race_id")
    field = Window.partitionBy("race_id")
    rows = rows.withColumn("__n", F.count(F.lit(1)).over(field)).checkpoint()
    stage_wins = rows.groupBy(group, "driver_id").agg(
        F.count_if(F.col("place") < F.col("__n")).cast("double").alias("__wins"))
    strengths = stage_wins.withColumn("strength", F.lit(1.0)).checkpoint()
    if strengths.isEmpty():
        return spark.createDataFrame([], f"{group} int, driver_id long, strength double")
    from_here = (Window.partitionBy("race_id").orderBy(F.col("place").desc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    up_to_here = (Window.partitionBy("race_id").orderBy("place")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    while True:
        s = strengths.select(group, "driver_id", "strength")
        staged = (rows.join(s, [group, "driver_id"])
                  .withColumn("__total", F.sum("strength").over(from_here))
                  .withColumn("__inv", F.when(F.col("place") < F.col("__n"),
                                              1.0 / F.col("__total")).otherwise(0.0))
                  .withColumn("__taken", F.sum("__inv").over(up_to_here)))
        denominators = staged.groupBy(group, "driver_id").agg(F.sum("__taken").alias("__den"))
        raw = (strengths.join(denominators, [group, "driver_id"])
               .withColumn("__raw", (F.col("__wins") + prior) / (F.col("__den") + prior))
               .checkpoint())
        scale = raw.groupBy(group).agg(F.avg("__raw").alias("__mean"))
        new = (raw.join(scale, group)
               .select(group, "driver_id", "__wins", "strength",
                       (F.col("__raw") / F.col("__mean")).alias("__next"))
               .checkpoint())
        change = new.agg(F.max(F.abs(F.log(F.col("__next")) - F.log(F.col("strength"))))) \
            .collect()[0][0]
        strengths = new.select(group, "driver_id", "__wins", F.col("__next").alias("strength"))
        if change < tolerance:
            break
    return strengths.select(group, "driver_id", "strength")
