"""Video catalog operators: current versions, title groups, series profiles,
editorial eligibility, replacement chains and per-device candidate ranking."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrecs.operators.cleaning import latest_rows, merge_versions
from sparkrecs.operators.ranking import global_rank, top_n_per_group
from sparkrecs.session import materialize

CATALOG_COLUMNS = [
    "vid", "title", "source", "category", "vip", "area", "play_count", "score", "hot",
    "updated_at",
]

# Title keys drop exactly these surrounding characters: space, tab, newline, CR.
_TITLE_EDGES = r"^[ \t\n\r]+|[ \t\n\r]+$"


def catalog_current(versions: DataFrame) -> DataFrame:
    """The latest version of every video.

    Of a video's rows with the latest ``updated_at``, each column takes its
    largest non-null value, so applying versions in any order (or merging a
    current table with new versions) gives the same table.
    """
    return merge_versions(versions, ["vid"], "updated_at").select(*CATALOG_COLUMNS)


def upsert_catalog(current: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge new catalog versions into a current table (insert or update)."""
    return catalog_current(current.select(*CATALOG_COLUMNS).unionByName(
        versions.select(*CATALOG_COLUMNS)))


def title_key(title) -> F.Column:
    """Trimmed (space, tab, newline, CR) and lower-cased title."""
    return F.lower(F.regexp_replace(title, _TITLE_EDGES, ""))


def match_titles(current: DataFrame) -> DataFrame:
    """``(vid, source, vid_ori)``: each video's most played video of the same title.

    Ties go to the smallest vid; a null play count ranks lowest; a null title
    maps to itself. The winner per title is a partial aggregate (a min over
    a struct), so a huge title group costs no more than a small one.
    """
    keyed = current.select("vid", "source", "play_count", title_key(F.col("title")).alias("k"))
    rank = F.struct(
        F.when(F.col("play_count").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("missing"),
        (-F.col("play_count")).alias("neg_plays"),
        F.col("vid").alias("vid"),
    )
    best = keyed.where(F.col("k").isNotNull()).groupBy("k").agg(F.min(rank).alias("b")).select(
        "k", F.col("b.vid").alias("vid_ori")
    )
    return keyed.join(best, "k", "left").select(
        "vid", "source", F.coalesce("vid_ori", "vid").alias("vid_ori")
    )


def kept_episodes(episodes: DataFrame) -> DataFrame:
    """Episodes numbered above 0, one per (vid, episode): latest upload, then largest id."""
    pick = F.max(F.struct("published_at", "episode_id", "dur")).alias("k")
    return (
        episodes.where(F.col("episode") > 0)
        .groupBy("vid", "episode")
        .agg(pick)
        .select("vid", "episode", "k.published_at", "k.episode_id", "k.dur")
    )


def continue_watching(plays: DataFrame, episodes: DataFrame, eligible: DataFrame) -> DataFrame:
    """Where each device goes on in every video it has begun: (did, rank, vid, episode, position, last_played).

    The latest play of a video's kept episodes decides. If it covered nine tenths of
    the episode, the next episode follows from its start, and a video without one is
    left out; else the same episode goes on where the play stopped.
    """
    kept = kept_episodes(episodes).join(eligible.select("vid"), "vid", "left_semi").select(
        "vid", "episode", "dur", F.lead("episode").over(Window.partitionBy("vid").orderBy("episode")).alias("next"))
    latest = plays.join(kept, ["vid", "episode"]).groupBy("did", "vid").agg(
        F.max(F.struct("ts", "play_id", "episode", "watch_seconds", "dur", "next")).alias("p"))
    finished = F.coalesce((F.col("p.dur") > 0) & (10 * F.col("p.watch_seconds") >= 9 * F.col("p.dur")), F.lit(False))
    places = latest.select(
        "did", "vid", F.when(finished, F.col("p.next")).otherwise(F.col("p.episode")).alias("episode"),
        F.when(finished, 0).otherwise(F.col("p.watch_seconds")).alias("position"), F.col("p.ts").alias("last_played"),
    ).where("episode is not null")
    rank = F.row_number().over(Window.partitionBy("did").orderBy(F.desc("last_played"), "vid")).cast("bigint")
    return places.select("did", rank.alias("rank"), "vid", "episode", "position", "last_played")


def series_profile(current: DataFrame, episodes: DataFrame) -> DataFrame:
    """Catalog fields plus episode range and count and duration statistics per video."""
    kept = kept_episodes(episodes)
    good_dur = F.when(F.col("dur") > 0, F.col("dur"))
    stats = kept.groupBy("vid").agg(
        F.min("episode").cast("bigint").alias("min_episode"),
        F.max("episode").cast("bigint").alias("max_episode"),
        F.count(F.lit(1)).cast("bigint").alias("nums_episode"),
        F.min(good_dur).cast("bigint").alias("min_dur"),
        F.max(good_dur).cast("bigint").alias("max_dur"),
        F.avg(good_dur).alias("avg_dur"),
        F.sum(good_dur).cast("bigint").alias("sum_dur"),
    )
    return current.select(
        "vid", "title", "source", "vip", "area", "play_count", "score", "hot"
    ).join(stats, "vid", "left")


def eligible_items(current: DataFrame, lists: DataFrame) -> DataFrame:
    """``(vid, source, vip)`` of catalog videos not denied by the editorial lists.

    Per video the entry with the latest ``added_at`` decides; at equal times
    deny wins; other list names are ignored.
    """
    entries = lists.where(F.col("list_name").isin("allow", "deny")).select(
        "vid", F.struct("added_at", (F.col("list_name") == "deny").alias("deny")).alias("e")
    )
    denied = entries.groupBy("vid").agg(F.max("e").alias("e")).where(F.col("e.deny")).select(
        "vid"
    )
    return current.join(denied, "vid", "left_anti").select("vid", "source", "vip")


def best_candidates(recall: DataFrame) -> DataFrame:
    """``(did, vid, rating)``: the largest non-null rating per device and video."""
    return (
        recall.where(F.col("rating").isNotNull())
        .groupBy("did", "vid")
        .agg(F.max("rating").alias("rating"))
    )


def rank_device_lists(cands: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` per device by rating descending then vid; adds ``rank`` (bigint)."""
    return top_n_per_group(
        cands, ["did"], [F.col("rating").desc(), F.col("vid").asc()], n, rank_col="rank"
    ).withColumn("rank", F.col("rank").cast("bigint"))


def rank_for_device(recall: DataFrame, current: DataFrame, n: int = 10) -> DataFrame:
    """Each device's top ``n`` recalled catalog videos with their source."""
    catalog = current.select("vid", "source")
    cands = best_candidates(recall.join(catalog.select("vid"), "vid", "left_semi"))
    ranked = rank_device_lists(cands, n)
    return ranked.join(catalog, "vid").select(
        "did", F.col("vid").alias("video_id"), "source", "rating", "rank"
    )


def method_scale(cands: DataFrame) -> DataFrame:
    """``(method, rating, scaled)``: the share of a method's candidates rated at most ``rating``.

    Positions come from one distributed sort, since a method can hold a large share of all rows.
    """
    order = ["method", "rating", "did", "vid"]  # the ids let a much repeated rating be split
    ranked = global_rank(cands.select(order), [F.col(c) for c in order], "at")
    steps = materialize(ranked.groupBy("method", "rating").agg(F.max("at").alias("last"), F.min("at").alias("first")))
    # One row per recall method.
    ends = steps.groupBy("method").agg(F.min("first").alias("start"), F.max("last").alias("end"))
    return steps.join(F.broadcast(ends), "method").select(
        "method", "rating", ((F.col("last") - F.col("start") + 1) / (F.col("end") - F.col("start") + 1)).alias("scaled")
    )


def blend_methods(recall: DataFrame, current: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` catalog videos per device by the sum of their scaled ratings over all methods.

    Of a method's repeated candidates the best rating counts; null and NaN ratings don't.
    """
    catalog = current.select("vid", "source")
    cands = materialize(
        recall.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
        .join(catalog, "vid", "left_semi")
        .groupBy("did", "vid", "method").agg(F.max("rating").alias("rating"))
    )
    blended = cands.join(method_scale(cands), ["method", "rating"]).groupBy("did", "vid").agg(
        F.sum("scaled").alias("rating")
    )
    ranked = top_n_per_group(
        blended, ["did"], [F.round("rating", 9).desc(), F.col("vid").asc()], n, rank_col="rank"
    )
    return ranked.join(catalog, "vid").select(
        "did", F.col("vid").alias("video_id"), "source", "rating", F.col("rank").cast("bigint").alias("rank")
    )


def replacement_mapping(replacements: DataFrame) -> DataFrame:
    """``(vid_from, vid_to)``: the latest target per source (ties: smallest target).

    A source whose chosen target is itself is not mapped.
    """
    chosen = (
        latest_rows(replacements, ["vid_from"], "created_at")
        .groupBy("vid_from")
        .agg(F.min("vid_to").alias("vid_to"))
    )
    return chosen.where(F.col("vid_from") != F.col("vid_to"))


def replace_items(recall: DataFrame, replacements: DataFrame) -> DataFrame:
    """Substitute mapped videos one hop; the best rating wins when rows merge."""
    mapping = replacement_mapping(replacements)
    moved = recall.where(F.col("rating").isNotNull()).join(
        mapping, recall["vid"] == mapping["vid_from"], "left"
    ).select("did", F.coalesce("vid_to", "vid").alias("vid"), "rating")
    return best_candidates(moved)


def resolve_replacements(replacements: DataFrame) -> DataFrame:
    """Follow replacement chains to their final target by pointer doubling.

    Each round joins the pointer table with itself, doubling the distance
    covered, so ``ceil(log2(n)) + 1`` rounds resolve chains of any length
    among ``n`` mapped videos; each round is checkpointed to cut lineage.
    Walks that never reach an unmapped video are cycles: ``vid_final`` and
    ``hops`` are null and ``in_cycle`` is true.
    """
    mapping = materialize(replacement_mapping(replacements))
    n = mapping.count()
    state = mapping.select(
        F.col("vid_from").alias("x"), F.col("vid_to").alias("p"), F.lit(1).cast("long").alias("d")
    )
    for _ in range(max(1, math.ceil(math.log2(max(n, 1))) + 1)):
        nxt = state.select(F.col("x").alias("p"), F.col("p").alias("p2"), F.col("d").alias("d2"))
        state = materialize(
            state.join(nxt, "p", "left").select(
                "x",
                F.coalesce("p2", "p").alias("p"),
                (F.col("d") + F.coalesce("d2", F.lit(0))).alias("d"),
            )
        )
    mapped = mapping.select(F.col("vid_from").alias("p"), F.lit(True).alias("m"))
    resolved = state.join(mapped, "p", "left").select(
        F.col("x").alias("vid_from"),
        F.when(F.col("m").isNull(), F.col("p")).alias("vid_final"),
        F.when(F.col("m").isNull(), F.col("d")).cast("int").alias("hops"),
        F.col("m").isNotNull().alias("in_cycle"),
    )
    return resolved


def recall_merge(recall: DataFrame) -> DataFrame:
    """One row per (device, video): sorted distinct methods and best rating."""
    return recall.groupBy("did", "vid").agg(
        F.array_sort(F.collect_set("method")).alias("methods"),
        F.max("rating").alias("best_rating"),
    )


def held_out_plays(plays: DataFrame, since: str) -> DataFrame:
    """Distinct (did, vid) of plays at or after ``since``."""
    return (
        plays.where(
            F.col("did").isNotNull() & F.col("vid").isNotNull()
            & (F.col("ts") >= F.lit(since).cast("timestamp_ntz"))
        )
        .select("did", "vid")
        .distinct()
    )


def recall_method_evaluation(recall: DataFrame, held_out: DataFrame) -> DataFrame:
    """Per recall method and for ``all``: predicted, test and hit pair counts.

    ``test`` counts held-out pairs of devices that received any pair from the
    method; precision = hits / predicted, recall = hits / test.
    """
    base = recall.select("did", "vid", "method")
    pred = base.unionByName(base.withColumn("method", F.lit("all"))).distinct()
    devices = pred.select("method", "did").distinct()
    test = devices.join(held_out, "did")
    hits = pred.join(held_out, ["did", "vid"])
    counts = (
        pred.groupBy("method").agg(F.count(F.lit(1)).alias("predicted"))
        .join(test.groupBy("method").agg(F.count(F.lit(1)).alias("test")), "method", "left")
        .join(hits.groupBy("method").agg(F.count(F.lit(1)).alias("hits")), "method", "left")
        .fillna(0, ["test", "hits"])
    )
    return counts.select(
        "method", "predicted", "test", "hits",
        F.try_divide(F.col("hits").cast("double"), F.col("predicted")).alias("precision"),
        F.try_divide(F.col("hits").cast("double"), F.col("test")).alias("recall"),
    )


def episode_reasons(episodes: DataFrame, catalog_vids: DataFrame) -> DataFrame:
    """Each episode row with ``reasons``: the defects it has."""
    kept = kept_episodes(episodes).select("episode_id", F.lit(True).alias("_kept"))
    known = catalog_vids.select("vid").distinct().withColumn("_known", F.lit(True))
    tagged = episodes.join(kept, "episode_id", "left").join(known, "vid", "left")
    reasons = F.filter(
        F.array(
            F.when(F.col("dur").isNull(), F.lit("null_dur")),
            F.when(F.col("dur").isNotNull() & (F.col("dur") <= 0), F.lit("negative_dur")),
            F.when(F.col("episode").isNull() | (F.col("episode") <= 0), F.lit("bad_episode")),
            F.when((F.col("episode") > 0) & F.col("_kept").isNull(), F.lit("reupload")),
            F.when(F.col("_known").isNull(), F.lit("unknown_vid")),
        ),
        lambda r: r.isNotNull(),
    )
    return tagged.withColumn("reasons", reasons).drop("_kept", "_known")
