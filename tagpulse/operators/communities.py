"""Communities of tags that are mostly used together.

A division of the graph is good if more weight lies inside its communities than
the vertices' strengths alone would put there (its modularity).  Vertices move
to the neighbouring community that gains most.  When none wants to move, every
community becomes one vertex of a smaller graph, whose vertices may move again.

In a round all vertices decide at once, from the same state, but only half of
them may move, another half each time.  So two neighbours don't keep
swapping places.  Which half follows from a hash, and ties go to the smaller
community, so every run gives the same result.  Vertices that still move when
only a few do stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.lineage import materialize, work_folder
from tagpulse.functions.ordering import global_rank
from tagpulse.functions.records import fold_tags

MOST_ROUNDS = 12
MOST_LEVELS = 4
# A level is settled when no more than this share of its vertices still moves.
STILL_MOVING = 0.01
# Gains below this share of the graph's weight are rounding.
LEAST_GAIN = 1e-9


def shared_videos(videos: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: in how many records two different folded tags
    occur together, in both directions; a tag counts once per record."""
    own = videos.select(F.array_distinct(fold_tags("tag")).alias("tags"))
    pairs = own.select(F.explode("tags").alias("src"), "tags").select("src", F.explode("tags").alias("dst"))
    return pairs.where("src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def _settled(links: DataFrame, total: int, most_rounds: int) -> DataFrame:
    """``(node, community)`` after the nodes of ``links(src, dst, weight)`` have
    moved to where they gain most.  A node's links to itself only count for
    its strength."""
    folder = work_folder(links.sparkSession, "moves")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        # a round reads its state several times, so each one starts from files
        rows.write.parquet(f"{folder}/{name}")
        return links.sparkSession.read.parquet(f"{folder}/{name}")

    start = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("strength"))
    nodes = stored(start.withColumn("community", F.col("node")), "start")
    size = nodes.count()
    between = links.where("src <> dst")
    before = size
    for turn in range(most_rounds):
        sizes = nodes.groupBy("community").agg(F.sum("strength").alias("size"))
        towards = (
            between.join(nodes.select(F.col("node").alias("dst"), "community"), "dst")
            .select(F.col("src").alias("node"), "community", "weight")
            .unionByName(nodes.select("node", "community", F.lit(0).cast("bigint").alias("weight")))
            .groupBy("node", "community")
            .agg(F.sum("weight").alias("weight"))
        )
        stays = F.col("community") == F.col("own")
        others = F.col("size") - F.when(stays, F.col("strength")).otherwise(0)
        gain = F.col("weight") - F.col("strength").cast("double") * others / total
        choices = (
            towards.join(nodes.select("node", "strength", F.col("community").alias("own")), "node")
            .join(sizes, "community")
            .withColumn("gain", gain)
            .groupBy("node", "strength", "own")
            .agg(
                F.max(F.struct("gain", (-F.col("community")).alias("last"))).alias("best"),
                F.max(F.when(stays, F.col("gain"))).alias("staying"),
            )
        )
        moves = (F.col("best.gain") > F.col("staying") + LEAST_GAIN * total) & (F.pmod(F.xxhash64("node") + turn, F.lit(2)) == 0)
        community = F.when(moves, -F.col("best.last")).otherwise(F.col("own")).alias("community")
        nodes = stored(choices.select("node", "strength", community, moves.alias("moved")), str(turn))
        moving = nodes.where("moved").count()
        # both halves have had their turn
        if before + moving <= STILL_MOVING * size:
            break
        before = moving
    return nodes.select("node", "community")


def tag_communities(videos: DataFrame, most_rounds: int = MOST_ROUNDS, most_levels: int = MOST_LEVELS) -> DataFrame:
    """``(tag, community, size)``: the community of every folded tag, named by
    its smallest tag, with its number of tags.  A tag that shares no record
    with another is a community of its own."""
    tags = videos.select(F.explode(fold_tags("tag")).alias("tag")).distinct()
    # numbers in the order of the tags, so that ties are settled alike in every run
    names = materialize(global_rank(tags, [F.asc("tag")], "id", "bigint"))
    pairs = shared_videos(videos)
    for end in ("src", "dst"):
        pairs = pairs.join(names.select(F.col("tag").alias(end), F.col("id").alias(f"{end}_id")), end).drop(end)
    links = materialize(pairs.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "weight"))
    total = links.agg(F.sum("weight")).first()[0]
    members = names.select("tag", F.col("id").alias("community"))
    for _ in range(most_levels if total else 0):
        settled = _settled(links, total, most_rounds)
        if not settled.where("node <> community").head(1):
            break
        members = materialize(
            members.join(settled.select(F.col("node").alias("community"), F.col("community").alias("joined")), "community", "left")
            .select("tag", F.coalesce("joined", "community").alias("community"))
        )
        for end in ("src", "dst"):
            links = links.join(settled.select(F.col("node").alias(end), F.col("community").alias(f"new_{end}")), end).drop(end)
            links = links.withColumnRenamed(f"new_{end}", end)
        links = materialize(links.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    named = members.groupBy("community").agg(F.min("tag").alias("name"), F.count(F.lit(1)).alias("size"))
    return members.join(named, "community").select("tag", F.col("name").alias("community"), "size")
