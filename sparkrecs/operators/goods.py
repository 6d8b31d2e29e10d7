"""Goods snapshot operators: numeric features, neighbour lists, changes, checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrecs.functions.dates import previous_day
from sparkrecs.functions.numbers import NUMERAL_PATTERN, fill_double, strip_space, to_double
from sparkrecs.operators.cells import nearest_neighbours
from sparkrecs.operators.cleaning import latest_rows
from sparkrecs.operators.ranking import collect_id_list, first_n, global_rank
from sparkrecs.operators.similarity import usable_vectors
from sparkrecs.sources.schemas import GOODS_FEATURES, GOODS_FLAGS
from sparkrecs.sources.tables import query_view

FEATURE_COLUMNS = ["goods_id", *GOODS_FEATURES, "dt"]


def snapshot_features(rows: DataFrame, keys: Sequence[str] = ("goods_id", "dt")) -> DataFrame:
    """One feature row per key from raw snapshot rows.

    Of a key's rows only those with the latest ``updated_at`` count; when
    several remain each feature takes its largest value. Each feature is a
    double: text must be a plain numeral, decimals convert to the nearest
    double, and null, NaN or non-numbers become -1.0. The id keeps its type.
    The window and the aggregate share one partitioning on ``keys``.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    converted = rows.select(
        *keys,
        "updated_at",
        *[fill_double(to_double(F.col(c), types[c])).alias(c) for c in GOODS_FEATURES],
    )
    latest = latest_rows(converted, list(keys), "updated_at")
    return latest.groupBy(*keys).agg(*[F.max(c).alias(c) for c in GOODS_FEATURES]).select(
        *FEATURE_COLUMNS
    )


def goods_features(goods: DataFrame, run_date=None, day: str | None = None) -> DataFrame:
    """Features of the snapshot day before ``run_date`` (or of ``day``).

    Rows with a null ``goods_id`` are dropped; categorical columns are not
    carried; deleted goods stay. The day filter is a literal on ``dt``.
    """
    day = day or previous_day(run_date)
    rows = goods.where((F.col("dt") == F.lit(day)) & F.col("goods_id").isNotNull())
    return snapshot_features(rows)


def feature_vector(cols: Sequence[str] = GOODS_FEATURES) -> Column:
    """The goods feature columns as one ``array<double>``, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def lists_from_ranked(ranked: DataFrame, vectors: DataFrame, id_col: str = "id",
                      vec_col: str = "v") -> DataFrame:
    """``(id, other_ids)`` from ranked neighbour rows ``(lid, rank, rid, ...)``.

    Every usable vector gets a row; one without neighbours gets an empty string.
    """
    lists = collect_id_list(ranked, "lid", "rid", order_by="rank")
    ids = usable_vectors(vectors, id_col, vec_col).select(F.col(id_col).alias("lid"))
    return ids.join(lists, "lid", "left").select(
        F.col("lid").alias("id"), F.coalesce("other_ids", F.lit("")).alias("other_ids")
    )


def neighbour_lists(
    vectors: DataFrame, k: int = 3, include_self: bool = True, id_col: str = "id",
    vec_col: str = "v",
) -> DataFrame:
    """``(id, other_ids)``: each usable vector's top ``k`` ids, comma-joined in rank order.

    Vectors that are all zero (or invalid) get no list and appear in none.
    A row whose only candidate would be itself gets an empty string.
    """
    ranked = nearest_neighbours(vectors, id_col, vec_col, k=k, include_self=include_self)
    return lists_from_ranked(ranked, vectors, id_col, vec_col)


def goods_vectors(features: DataFrame, feature_cols: Sequence[str] = GOODS_FEATURES,
                  limit: int | None = None) -> DataFrame:
    """``(id, v)``: each goods's feature vector, optionally only the ``limit`` smallest ids."""
    vectors = features.select(F.col("goods_id").alias("id"), feature_vector(feature_cols).alias("v"))
    return first_n(vectors, "id", limit) if limit is not None else vectors


def similar_goods(
    features: DataFrame,
    k: int = 3,
    include_self: bool = True,
    limit: int | None = None,
    feature_cols: Sequence[str] = GOODS_FEATURES,
) -> DataFrame:
    """Each goods's ``k`` most cosine-similar goods of the same feature frame.

    ``limit`` keeps only the goods with the smallest ids (as subjects and as
    candidates) before zero vectors are dropped.
    """
    return neighbour_lists(goods_vectors(features, feature_cols, limit), k=k,
                           include_self=include_self)


def standardize(features: DataFrame, cols: Sequence[str] = GOODS_FEATURES) -> DataFrame:
    """Replace each column by its population z-score; a constant column becomes 0.

    The means and deviations are one aggregate row (two numbers per column),
    read back as literals.
    """
    stats = features.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in cols],
    ).first()
    out = []
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return features.select(*[F.col(c) for c in features.columns if c not in cols], *out)


def neighbour_columns(lists: DataFrame, n: int = 3) -> DataFrame:
    """Spread comma-joined neighbour ids into ``col0``.. as bigint; missing are null."""
    ids = F.split(F.col("other_ids"), ",")
    return lists.select(
        F.col("id"), *[F.get(ids, i).try_cast("bigint").alias(f"col{i}") for i in range(n)]
    )


def day_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(goods_id, change)`` for goods added, removed or changed between two days."""
    o = old.select("goods_id", F.array(*GOODS_FEATURES).alias("o"))
    n = new.select("goods_id", F.array(*GOODS_FEATURES).alias("n"))
    joined = o.join(n, "goods_id", "full_outer")
    change = (
        F.when(F.col("o").isNull(), F.lit("added"))
        .when(F.col("n").isNull(), F.lit("removed"))
        .when(~F.col("o").eqNullSafe(F.col("n")), F.lit("changed"))
    )
    return joined.select("goods_id", change.alias("change")).where(F.col("change").isNotNull())


def categorical_indexes(day_rows: DataFrame) -> DataFrame:
    """Frequency indexes of the categorical columns of one goods row per id.

    Index 0 is the value held by most goods, then by descending count, ties by
    value; a null gets the number of distinct non-null values. ``goods_classify``
    is trimmed and lower-cased first. Ranks are assigned by a distributed sort.
    """
    base = day_rows.select(
        "goods_id",
        F.col("category_id").alias("category"),
        F.col("store_id").alias("store"),
        F.lower(strip_space(F.col("goods_classify"))).alias("classify"),
    )
    out = base
    for name in ["category", "store", "classify"]:
        counts = base.where(F.col(name).isNotNull()).groupBy(name).agg(
            F.count(F.lit(1)).alias("n")
        )
        ranked = global_rank(counts, [F.col("n").desc(), F.col(name).asc()], "r")
        distinct = ranked.agg(F.count(F.lit(1))).first()[0]
        index = ranked.select(name, (F.col("r") - 1).cast("int").alias(f"{name}_index"))
        out = out.join(index, name, "left").withColumn(
            f"{name}_index", F.coalesce(F.col(f"{name}_index"), F.lit(distinct).cast("int"))
        )
    return out.select(
        "goods_id", "category_index", "store_index",
        F.col("classify_index").alias("classify_index"),
    )


def day_rows(goods: DataFrame, day: str) -> DataFrame:
    """One raw snapshot row per goods for ``day``, chosen as the feature job does."""
    rows = goods.where((F.col("dt") == F.lit(day)) & F.col("goods_id").isNotNull())
    latest = latest_rows(rows, ["goods_id"], "updated_at")
    others = [c for c in goods.columns if c not in ("goods_id",)]
    return latest.groupBy("goods_id").agg(*[F.max(c).alias(c) for c in others])


def snapshot_reasons(goods: DataFrame) -> DataFrame:
    """Each snapshot row with ``reasons``: the array of rule names it breaks."""
    weight = F.col("goods_weight")
    bad_weight = weight.isNotNull() & ~strip_space(weight).rlike(NUMERAL_PATTERN)
    measures = ["market_price", "shop_price", "integral", "sell_number"]
    null_measure = F.lit(False)
    for c in measures:
        null_measure = null_measure | F.col(c).isNull()
    null_flag = F.lit(False)
    bad_flag = F.lit(False)
    for c in GOODS_FLAGS:
        null_flag = null_flag | F.col(c).isNull()
        bad_flag = bad_flag | (F.col(c).isNotNull() & ~F.col(c).isin(0, 1))
    all_cols = goods.columns
    copy_no = F.row_number().over(
        Window.partitionBy(*all_cols).orderBy(F.lit(1))
    )
    latest = F.max("updated_at").over(Window.partitionBy("goods_id", "dt"))
    flagged = goods.withColumn("_copy", copy_no).withColumn("_latest", latest)
    reasons = F.filter(
        F.array(
            F.when(F.col("goods_id").isNull(), F.lit("null_goods_id")),
            F.when(bad_weight, F.lit("bad_weight")),
            F.when(null_measure, F.lit("null_measure")),
            F.when(null_flag, F.lit("null_flag")),
            F.when(bad_flag, F.lit("bad_flag")),
            F.when(F.col("_copy") > 1, F.lit("exact_copy")),
            F.when(
                F.col("goods_id").isNotNull() & (F.col("_latest") > F.col("updated_at")),
                F.lit("superseded"),
            ),
        ),
        lambda r: r.isNotNull(),
    )
    return flagged.withColumn("reasons", reasons).drop("_copy", "_latest")



# ---------------------------------------------------------------- current table

CURRENT_COLUMNS = [
    "goods_id", "first_dt", "last_dt", "days_seen", "updated_at", "is_delete", "shop_price",
    "sell_number",
]


def category_on_day(goods: DataFrame) -> DataFrame:
    """``(goods_id, days)``: each goods's categories as an array of (dt, category_id), oldest first.

    Of a snapshot day's rows the latest ``updated_at`` decides, then the largest
    category. The array has one entry per snapshot day of the goods.
    """
    daily = goods.where(F.col("goods_id").isNotNull()).groupBy("goods_id", "dt").agg(
        F.max(F.struct("updated_at", "category_id")).alias("last")
    )
    return daily.groupBy("goods_id").agg(
        F.array_sort(F.collect_list(F.struct("dt", F.col("last.category_id").alias("category_id")))).alias("days")
    )


def category_funnel(events: DataFrame, goods: DataFrame) -> DataFrame:
    """Users who viewed, carted and bought, the share of viewers who bought, and revenue per day and category.

    ``events`` are clean events, one row per event. An event belongs to the
    category its goods had that day, or to its first known one before that;
    events on unknown goods have a null category. Anonymous events count only
    for revenue. Events collapse per user and goods before the categories are
    joined, so a popular goods sends few rows.
    """
    did = [F.max((F.col("action") == a).cast("int")).alias(a) for a in ("view", "cart", "buy")]
    paid = F.when(F.col("action") == "buy", F.col("qty") * F.col("price"))
    per_goods = events.groupBy("dt", "goods_id", "user_id").agg(*did, F.sum(paid).alias("revenue"))
    before = F.filter("days", lambda d: d["dt"] <= F.col("events.dt"))
    category = F.coalesce(F.try_element_at(before, F.lit(-1)), F.get("days", 0))["category_id"]
    per_user = (
        per_goods.alias("events").join(category_on_day(goods), "goods_id", "left")
        .withColumn("category_id", category)
        .groupBy("dt", "category_id", "user_id")
        .agg(*[F.max(a).alias(a) for a in ("view", "cart", "buy")], F.sum("revenue").alias("revenue"))
    )
    known = F.col("user_id").isNotNull()
    users = {
        "view_users": known & (F.col("view") == 1),
        "cart_users": known & (F.col("cart") == 1),
        "buy_users": known & (F.col("buy") == 1),
        "converted_users": known & (F.col("view") == 1) & (F.col("buy") == 1),
    }
    report = per_user.groupBy("dt", "category_id").agg(
        *[F.count_if(test).alias(name) for name, test in users.items()],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    return report.select(
        "dt", "category_id", *users,
        F.try_divide(F.col("converted_users"), F.col("view_users")).alias("conversion"), "revenue",
    )


def day_state(rows: DataFrame) -> DataFrame:
    """One current-table row per goods from the snapshot rows of one or more days.

    Each (goods, day) counts as one day seen; the state columns come from the
    rows of the latest day with the latest ``updated_at`` (largest value per
    column when several rows tie).
    """
    per_day = rows.where(F.col("goods_id").isNotNull()).select(
        "goods_id",
        F.col("dt").alias("first_dt"), F.col("dt").alias("last_dt"),
        F.lit(1).cast("bigint").alias("days_seen"),
        "updated_at", "is_delete", "shop_price", "sell_number",
    )
    # Collapse each (goods, day) to one row before merging, so a day counts once.
    w = Window.partitionBy("goods_id", "last_dt")
    one_per_day = (
        per_day.withColumn("_k", F.max("updated_at").over(w))
        .where(F.col("updated_at") == F.col("_k"))
        .groupBy("goods_id", "last_dt")
        .agg(
            F.first("first_dt").alias("first_dt"), F.first("days_seen").alias("days_seen"),
            F.max("updated_at").alias("updated_at"), F.max("is_delete").alias("is_delete"),
            F.max("shop_price").alias("shop_price"), F.max("sell_number").alias("sell_number"),
        )
    )
    return merge_current(one_per_day.select(*CURRENT_COLUMNS))


def merge_current(states: DataFrame) -> DataFrame:
    """Combine current-table rows of the same goods (an associative merge).

    first and last day are the extremes, days add up, and the state comes
    from the row(s) with the latest (last day, updated_at), ties taking the
    largest value per column. The window and the aggregate share one
    partitioning on goods_id.
    """
    w = Window.partitionBy("goods_id")
    key = F.struct("last_dt", "updated_at")
    marked = (
        states.withColumn("_first", F.min("first_dt").over(w))
        .withColumn("_days", F.sum("days_seen").over(w))
        .withColumn("_k", F.max(key).over(w))
        .where(key == F.col("_k"))
    )
    return marked.groupBy("goods_id").agg(
        F.first("_first").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.first("_days").alias("days_seen"),
        F.max("updated_at").alias("updated_at"),
        F.max("is_delete").alias("is_delete"),
        F.max("shop_price").alias("shop_price"),
        F.max("sell_number").alias("sell_number"),
    ).select(*CURRENT_COLUMNS)


# ---------------------------------------------------------------- incremental lists


def incremental_neighbours(
    old_vectors: DataFrame,
    new_vectors: DataFrame,
    old_neighbours: DataFrame,
    k: int = 3,
    include_self: bool = True,
) -> DataFrame:
    """New-day top-``k`` neighbour rows from the previous day's rows and the changes.

    ``*_vectors`` are ``(id, v)``; ``old_neighbours`` are the previous run's
    ``(lid, rank, rid, score, rank_key)`` rows. A goods is *dirty* when it is
    new or its vector changed; *gone* when it disappeared or changed. Goods
    whose old list holds a gone goods, and dirty goods, are rescored against
    every new vector. Every other goods keeps its old candidates (their scores
    are unchanged) and is scored only against the dirty goods. The result
    equals a full recompute.
    """
    from sparkrecs.operators.similarity import block_scores, merge_top_k

    old_u = usable_vectors(old_vectors, "id", "v")
    new_u = usable_vectors(new_vectors, "id", "v")
    joined = old_u.withColumnRenamed("v", "ov").join(new_u.withColumnRenamed("v", "nv"), "id",
                                                     "full_outer")
    unchanged = joined.where(F.col("ov").isNotNull() & F.col("nv").isNotNull()
                             & (F.col("ov") == F.col("nv"))).select("id")
    dirty = new_u.join(unchanged, "id", "left_anti")
    gone = old_u.join(unchanged, "id", "left_anti").select(F.col("id").alias("rid"))
    stale = old_neighbours.join(gone, "rid", "left_semi").select("lid").distinct()
    rescore = new_u.join(stale.withColumnRenamed("lid", "id"), "id", "left_semi").unionByName(
        dirty).distinct()
    keep = new_u.join(rescore.select("id"), "id", "left_anti")

    full = block_scores(
        rescore, new_u, left_id="id", right_id="id", left_vec="v", right_vec="v", k=k,
        exclude_self=not include_self,
    )
    fresh = block_scores(
        keep, dirty, left_id="id", right_id="id", left_vec="v", right_vec="v", k=k,
        exclude_self=not include_self,
    )
    carried = old_neighbours.join(keep.select(F.col("id").alias("lid")), "lid", "left_semi") \
        .select("lid", "rid", "score", "rank_key")
    return merge_top_k(full.unionByName(fresh).unionByName(carried), k)


HISTORY_STATE = ["category_id", "store_id", "market_price", "shop_price", "is_delete"]


def day_states(snapshots: DataFrame) -> DataFrame:
    """One state per goods and snapshot day, from the latest extract: (goods_id, the state, dt).

    If several rows share the latest extract time, each column takes its largest value.
    """
    extracts = snapshots.where("goods_id is not null").groupBy("goods_id", "dt", "updated_at").agg(
        *[F.max(c).alias(c) for c in HISTORY_STATE])
    latest = extracts.groupBy("goods_id", "dt").agg(F.max_by(F.struct(*HISTORY_STATE), "updated_at").alias("state"))
    return latest.select("goods_id", "state.*", "dt")


#: Periods of unchanged state. A day without the goods ends a period.
HISTORY_SQL = """
WITH days AS (
    SELECT dt, row_number() OVER (ORDER BY dt) AS number FROM (SELECT DISTINCT dt FROM {states})
), marked AS (
    SELECT s.*, number, struct(category_id, store_id, market_price, shop_price, is_delete) AS state,
        lag(number) OVER goods AS before_number,
        lag(struct(category_id, store_id, market_price, shop_price, is_delete)) OVER goods AS before_state
    FROM {states} s JOIN days USING (dt) WINDOW goods AS (PARTITION BY goods_id ORDER BY number)
), numbered AS (
    SELECT *, sum(CASE WHEN before_number = number - 1 AND before_state <=> state THEN 0 ELSE 1 END)
        OVER (PARTITION BY goods_id ORDER BY number) AS period
    FROM marked
)
SELECT goods_id, min(dt) AS valid_from, max(dt) AS valid_to, max(number) = (SELECT max(number) FROM days) AS is_current,
    first(category_id) AS category_id, first(store_id) AS store_id, first(market_price) AS market_price,
    first(shop_price) AS shop_price, first(is_delete) AS is_delete
FROM numbered GROUP BY goods_id, period
"""


def state_periods(states: DataFrame) -> DataFrame:
    """The history of each goods as one row per longest run of days with the same state.

    The table of days has one row per snapshot day; the windows are per goods.
    """
    return query_view(states, HISTORY_SQL, "states")
