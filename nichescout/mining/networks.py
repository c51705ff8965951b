"""Graph analysis of tags, games and companies: PageRank and connected components.

A random walk's stationary distribution is the solution of a linear system. For both PageRank
variants here, the system has one unknown per tag and its coefficients are sums over tag pairs.
Building it takes a single scan of the games, whereas power iteration would need dozens to converge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.catalogue import filter_by_games, collect_tag_sets
from nichescout.operators.components import connected_components
from nichescout.operators.cooccurrence import count_cooccurrences
from nichescout.operators.linear_systems import solve
from nichescout.operators.skew import salted_join
from nichescout.sources.scratch import materialize, materialize_with_metrics


def compute_tag_pagerank(tags: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank on the tag co-occurrence graph, with edges weighted by shared game count."""
    pairs = materialize(count_cooccurrences(collect_tag_sets(tags), "tags"))
    is_edge = F.col("item") != F.col("partner")
    nodes = materialize(
        pairs.withColumn("tag", F.explode(F.array("item", "partner")))
        .groupBy(F.col("tag").alias("item"))
        .agg(
            F.count_if(is_edge).alias("n_neighbours"),
            F.coalesce(F.sum(F.when(is_edge, F.col("n"))), F.lit(1)).alias("strength"),
        )
    )
    # With probability = strength * value, the balance equation for each tag is
    # strength * value - damping * sum(weight * neighbour's value) = teleport term.
    # The teleport term is the same for all tags, so set it to 1 and normalise the result.
    linear_system = nodes.selectExpr(
        "item", "item AS partner", "double(strength) AS coefficient", "1D AS constant"
    ).unionByName(
        pairs.filter(is_edge).withColumn("coefficient", -damping * F.col("n")),
        allowMissingColumns=True,
    )
    raw_ranks = nodes.join(solve(linear_system), "item").withColumn(
        "mass", F.expr("strength * value")
    )
    total_mass = raw_ranks.agg(F.sum("mass")).scalar()
    return raw_ranks.select(
        F.col("item").alias("tag"),
        "n_neighbours",
        (F.col("mass") / total_mass).alias("centrality"),
    )


def score_lookalikes(
    games: DataFrame, tags: DataFrame, seeds: DataFrame, restart_prob: float = 0.3
) -> DataFrame:
    """Score each tagged game's `affinity` to the seeds using personalised PageRank on shared tags.

    The random walk restarts at a random tagged seed with probability `restart_prob`. Otherwise it
    moves to one of the current game's tags, then to one of that tag's games. Returns an empty
    DataFrame if no seed has tags.
    """
    flagged_games = filter_by_games(collect_tag_sets(tags), games).join(
        seeds.select("app_id", F.lit(True).alias("is_seed")), "app_id", "left"
    )
    tag_sets, metrics = materialize_with_metrics(
        flagged_games.fillna(False, "is_seed"), {"seeds": F.count_if("is_seed")}
    )
    if not metrics["seeds"]:
        return tag_sets.filter("is_seed").select(
            "app_id", "is_seed", F.lit(0.0).alias("affinity")
        )

    restart_mass = F.col("is_seed").cast("int") * (restart_prob / metrics["seeds"])
    weighted_tag_sets = tag_sets.withColumns(
        {"passage": 1 / F.size("tags"), "inflow": restart_mass / F.size("tags")}
    )
    # Solve for the probability mass that a tag sends to each of its n games:
    # n * value - (1 - restart_prob) * sum(passage * other tag's value) = inflow from the seeds.
    diagonal = F.when(F.col("item") == F.col("partner"), F.col("n")).otherwise(0)
    linear_system = count_cooccurrences(
        weighted_tag_sets, "tags", weights=["passage", "inflow"]
    ).withColumns(
        {
            "coefficient": diagonal - (1 - restart_prob) * F.col("passage"),
            "constant": F.col("inflow"),
        }
    )
    return (
        tag_sets.withColumn("item", F.explode("tags"))
        .join(solve(linear_system), "item")
        .groupBy("app_id", "is_seed")
        .agg((restart_mass + (1 - restart_prob) * F.sum("value")).alias("affinity"))
    )


def find_company_groups(metadata: DataFrame) -> DataFrame:
    """Group developers and publishers into connected components linked by shared games.

    Returns one row per company with its group's `n_companies` and `n_games`. Each group is named
    after the company that sorts first.
    """
    edges = materialize(
        metadata.dropna(how="all", subset=["developer", "publisher"])
        .groupBy(
            F.coalesce("developer", "publisher").alias("node"),
            F.coalesce("publisher", "developer").alias("other"),
        )
        .count()
    )
    companies = connected_components(edges.select("node", "other"))
    # A game's developer and publisher are in the same component, so count it for only one of them.
    game_counts = edges.groupBy("node").agg(F.sum("count").alias("n_games"))
    groups = (
        companies.join(game_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_name"),
            F.count("*").alias("n_companies"),
            F.sum("n_games").alias("n_games"),
        )
    )
    return salted_join(
        companies, materialize(groups), "component", spread_by="node"
    ).select(F.col("node").alias("company"), "group_name", "n_companies", "n_games")
