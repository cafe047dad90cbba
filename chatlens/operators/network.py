"""Graph analytics: author overlap between chats, chat communities and user influence within a chat."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators import pagerank
from chatlens.operators.conversations import first_message_per_sender, opener_and_reply
from chatlens.operators.history import History
from chatlens.operators.lookups import reset_partitioning
from chatlens.session import parallelism
from chatlens.sources.scratch import checkpoint

cloudpickle.register_pickle_by_value(pagerank)

# Approximate number of chats per side of a tile when generating an author's chat pairs.
TILE_CHATS = 256


def memberships(history: History) -> DataFrame:
    """Return the distinct (``chat_id``, ``sender_user_id``) pairs for known chats and senders."""
    pairs = history.messages.select("chat_id", "sender_user_id").distinct()
    return history.of_known_senders(pairs).join(history.chats, "chat_id", "left_semi")


def chat_author_overlap(history: History, tile_chats: int = TILE_CHATS) -> DataFrame:
    """Compute shared and per-chat author counts and the Jaccard index for each pair of chats sharing an author.

    The output has a row for every pair of an author's chats, so it is quadratic in the maximum chats per author.
    To handle skew, an author's chats are hashed into small buckets, and each pair of buckets forms a tile.
    Identical tiles are merged across authors, then repartitioned and exploded. Chats per author are not capped.
    """
    members = checkpoint(memberships(history))
    bucket_count = F.expr(f"ceil(count(*) / {tile_chats:d}) AS lists")
    skewed_authors = (
        members.groupBy("sender_user_id").agg(bucket_count).where("lists > 1")
    )
    hashed = members.join(
        reset_partitioning(skewed_authors), "sender_user_id", "left"
    ).selectExpr(
        "sender_user_id",
        "chat_id",
        "pmod(xxhash64(chat_id), coalesce(lists, 1)) AS list_number",
    )
    buckets = hashed.groupBy("sender_user_id", "list_number").agg(
        F.expr("sort_array(collect_list(chat_id)) AS chats")
    )
    tiles = buckets.selectExpr("sender_user_id", "chats AS chats_a").join(
        buckets.selectExpr("sender_user_id", "chats AS chats_b"), "sender_user_id"
    )
    tiles = (
        tiles.where("chats_a[0] < element_at(chats_b, -1)")
        .groupBy("chats_a", "chats_b")
        .count()
    )
    tiles = tiles.repartition(parallelism(tiles.sparkSession))
    pairs = tiles.selectExpr("explode(chats_a) AS chat_a", "chats_b", "count")
    pairs = pairs.selectExpr("chat_a", "explode(chats_b) AS chat_b", "count").where(
        "chat_a < chat_b"
    )
    overlap = pairs.groupBy("chat_a", "chat_b").agg(
        F.expr("sum(count) AS shared_authors")
    )

    sizes = reset_partitioning(members.groupBy("chat_id").count())
    joined = overlap.join(sizes.toDF("chat_a", "authors_a"), "chat_a").join(
        sizes.toDF("chat_b", "authors_b"), "chat_b"
    )
    jaccard = "shared_authors / (authors_a + authors_b - shared_authors) AS jaccard"
    return joined.selectExpr(
        "chat_a", "chat_b", "shared_authors", "authors_a", "authors_b", jaccard
    )


def chat_communities(history: History) -> DataFrame:
    """Return every known chat with its connected component's smallest chat id (``community_id``) and size.

    Chats are connected transitively by shared authors. Linking each author's chats to the one with the smallest
    id yields the same components as linking all pairs, with only one edge per membership.
    """
    members = checkpoint(memberships(history))
    min_chat_ids = reset_partitioning(
        members.groupBy("sender_user_id").agg(F.expr("min(chat_id) AS low"))
    )
    labels = connected_components(
        members.join(min_chat_ids, "sender_user_id").selectExpr(
            "chat_id AS high", "low"
        )
    )
    chats = history.chats.join(labels.toDF("chat_id", "smallest"), "chat_id", "left")
    chats = chats.selectExpr("chat_id", "coalesce(smallest, chat_id) AS community_id")
    sizes = reset_partitioning(labels.groupBy("low").count()).toDF(
        "community_id", "others"
    )
    joined = chats.join(sizes, "community_id", "left")
    return joined.selectExpr(
        "chat_id", "community_id", "coalesce(others, 0) + 1 AS community_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (``high`` >= ``low``) to a single edge from each node to the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Neither step adds edges, and neighbours are only aggregated and joined, never collected.
    """
    edges = checkpoint(edges.where("high != low").distinct())
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to the smallest node in its neighbourhood.
        min_neighbours = reset_partitioning(
            edges.groupBy("high").agg(F.min("low"))
        ).toDF("low", "smallest")
        edges = edges.join(min_neighbours, "low", "left").selectExpr(
            "high", "coalesce(smallest, low) AS low"
        )

        # Small-star: connect each node and its other smaller neighbours to its smallest neighbour.
        min_neighbours = reset_partitioning(
            edges.groupBy("high").agg(F.min("low"))
        ).toDF("high", "smallest")
        edges = edges.join(min_neighbours, "high").selectExpr(
            "IF(low = smallest, high, low) AS high", "smallest AS low"
        )
        edges = checkpoint(edges.distinct())
    return edges


def starter_influence(
    history: History, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank per chat, with an edge from each day's first responder to the conversation starter.

    A chat gains at most one edge per day, so graph size is bounded by the number of days, not message volume.
    Spark aggregates the messages into these graphs, and each task then ranks a whole batch of chats at once.
    """
    daily_openers = opener_and_reply(
        history.of_known_senders(first_message_per_sender(history.daytime()))
    )
    graphs = daily_openers.where("reply IS NOT NULL").groupBy("chat_id")
    edge = "struct(reply.sender_user_id AS source, opener.sender_user_id AS target)"
    graphs = graphs.agg(F.expr(f"collect_list({edge}) AS edges"))
    rank_batches = partial(pagerank.rank_chats, iterations, damping)
    return graphs.mapInArrow(
        rank_batches, "chat_id bigint, user_id bigint, score double"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple edges to smaller nodes, or edges to both smaller and larger nodes."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, down)").groupBy(
        "node"
    )
    return (
        endpoints.agg(F.expr("sum(down) + max(1 - down) AS roles"))
        .where("roles > 1")
        .isEmpty()
    )
