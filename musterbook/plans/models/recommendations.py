"""Game recommendations based on association rules between titles."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.times import today
from musterbook.operators.graph.meetings import build_co_occurrence_network, fingerprint
from musterbook.operators.joins import join_dimension, repartition_by_keys
from musterbook.operators.periods import filter_before_date
from musterbook.operators.ranking import add_global_rank, top_n_per_group
from musterbook.plans.games.titles import get_user_titles
from musterbook.scratch import materialize
from musterbook.settings import configurable
from musterbook.sources.tables import Tables

# Minimum support and confidence for a rule of the form "players of A also play B".
MIN_SHARED_PLAYERS = 3
MIN_CONFIDENCE = Decimal("0.05")

# Added to a title's player count to shrink the confidence of rules based on few players.
SHRINKAGE = 5

# Decimal sums are order-independent, unlike floating-point sums.
_EXACT_DECIMAL_TYPE = "decimal(10, 9)"


def mine_association_rules(user_titles: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return association rules from `known_title` to `title`, with their `confidence`."""
    antecedents = popularity.select(F.col("title").alias("node"), "players")
    smoothed_count = F.col("players") + SHRINKAGE
    min_weights = antecedents.select(
        "node", (smoothed_count * MIN_CONFIDENCE).alias("floor")
    )
    network = build_co_occurrence_network(user_titles, "title", ["user_id"]).at_least(
        MIN_SHARED_PLAYERS
    )
    return (
        join_dimension(network.links_above(min_weights), antecedents, "node")
        .select(
            "node", "peer", (F.col("weight") / smoothed_count).cast(_EXACT_DECIMAL_TYPE)
        )
        .toDF("known_title", "title", "confidence")
    )


def recommend_games(activity: DataFrame, cutoff: date, top_n: int = 5) -> DataFrame:
    """Return the top unplayed titles for every user who played before `cutoff`.

    A title's score is the summed confidence of the rules that lead to it from the user's played
    titles. Popularity breaks ties and fills any remaining positions. Users with identical sets of
    titles are deduplicated, so each set is scored once.
    """
    played = get_user_titles(filter_before_date(activity, cutoff))
    player_counts = played.groupBy("title").agg(F.count("*").alias("players"))
    popularity = materialize(
        add_global_rank(player_counts, "rank", [F.desc("players"), "title"])
    )
    ranks = popularity.select("title", "rank")

    rules = join_dimension(mine_association_rules(played, popularity), ranks, "title")
    user_libraries = materialize(
        played.groupBy("user_id").agg(fingerprint("title").alias("library"))
    )
    representative_users = user_libraries.groupBy("library").agg(
        F.min("user_id").alias("user_id")
    )
    played = materialize(played.join(representative_users, "user_id").drop("user_id"))
    antecedents = repartition_by_keys(played, "library", "title").withColumnRenamed(
        "title", "known_title"
    )
    rule_candidates = join_dimension(antecedents, materialize(rules), "known_title")
    # For a user with k titles, the k + top_n most popular include at least `top_n` unplayed ones.
    top_ranks = F.explode(F.sequence(F.lit(1), F.col("count") + top_n)).alias("rank")
    popular_candidates = join_dimension(
        played.groupBy("library").count().select("library", top_ranks), ranks, "rank"
    )
    scores = (
        rule_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .groupBy("library", "title")
        .agg(
            F.zeroifnull(F.sum("confidence")).alias("score"),
            F.min("rank").alias("rank"),
        )
        .join(played, ["library", "title"], "left_anti")
    )
    recommendations = top_n_per_group(
        scores, ["library"], [F.desc("score"), "rank"], top_n
    )
    return join_dimension(user_libraries, recommendations, "library").select(
        "user_id", "place", "title", F.col("score").cast("double")
    )


@configurable
def run_recommend_games(
    spark: SparkSession, table_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Recommend five unplayed games to each player."""
    return recommend_games(Tables(spark, table_dir).activity, cutoff or today())
