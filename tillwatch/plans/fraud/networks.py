"""Graph analysis of fraud risk between clients with shared identifiers, and between cards and terminals."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import aliased_columns
from tillwatch.model import CLIENTS, TRANSACTIONS
from tillwatch.operators import graph
from tillwatch.operators.keyed import lookup_join
from tillwatch.operators.links import listings
from tillwatch.operators.sequences import guessed_amounts
from tillwatch.sources.tables import open_tables
from tillwatch.storage.scratch import materialize

# A passport or phone shared by more clients than this is a data-entry placeholder, not a real identifier.
MAX_HOLDERS = 20


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into connected components by shared passports or phones.

    The group ID is the smallest client ID in the component. An unconnected client forms its own group.
    """
    history = open_tables(spark, data_dir).read(CLIENTS.history)
    members = graph.find_connected_components(find_shared_identifiers(history))
    groups = members.groupBy("component").agg(
        *aliased_columns(group_id="min(node)", group_size="count(*)")
    )
    client_groups = lookup_join(members, groups, "component").withColumnRenamed(
        "node", "client_id"
    )
    return (
        history.select("client_id")
        .distinct()
        .join(client_groups, "client_id", "left")
        .select(
            "client_id",
            *aliased_columns(
                group_id="coalesce(group_id, client_id)",
                group_size="coalesce(group_size, 1)",
            ),
        )
    )


def blacklist_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops, via shared passports or phones, from each client to the nearest blacklisted passport holder."""
    tables = open_tables(spark, data_dir)
    history = tables.read(CLIENTS.history)
    seeds = lookup_join(
        history, listings(tables), "passport_num", "left_semi"
    ).selectExpr("client_id AS node")
    nearest = graph.find_nearest_seeds(
        find_shared_identifiers(history), seeds.distinct()
    )
    return nearest.selectExpr("node AS client_id", "hops", "seed AS nearest_listed")


def find_shared_identifiers(history: DataFrame) -> DataFrame:
    """Return `(node, link)` edges from each client to every passport and phone ever shared with another client."""
    identifiers_sql = "concat('passport ', nullif(passport_num, '')), concat('phone ', nullif(phone, ''))"
    edges = (
        history.selectExpr(
            "client_id AS node", f"explode(array({identifiers_sql})) AS link"
        )
        .dropna()
        .distinct()
    )
    shared_identifiers = (
        edges.groupBy("link").count().where(f"count BETWEEN 2 AND {MAX_HOLDERS}")
    )
    return materialize(lookup_join(edges, shared_identifiers, "link", "left_semi"))


def terminal_risk_propagation(
    spark: SparkSession, data_dir: str, steps: int = 10, restart: float = 0.15
) -> DataFrame:
    """Score terminals for skimming risk using personalized PageRank seeded with cards flagged for amount guessing."""
    transactions = open_tables(spark, data_dir).read(TRANSACTIONS)
    card_terminals = transactions.select("card_num", "terminal").dropna().distinct()
    flagged_cards = (
        guessed_amounts(transactions)
        .selectExpr("card_num", "true AS caught")
        .distinct()
    )
    edges = materialize(lookup_join(card_terminals, flagged_cards, "card_num"))
    seed_count = edges.where("caught").select("card_num").distinct().count()
    edges = edges.selectExpr(
        "card_num", "terminal", f"if(caught, 1D / {max(seed_count, 1)}, 0D) AS start"
    )
    terminal_scores = graph.compute_personalised_pagerank(
        edges, "card_num", "terminal", steps, restart
    )
    return terminal_scores.selectExpr(
        "terminal", "degree AS cards", "marked AS suspect_cards", "score AS risk"
    )
