"""Declared schemas of the raw input tables.

Reading with a declared schema keeps a job's types fixed even when a new file
arrives with a drifted footer, and it is required for streaming file sources.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_F = T.FloatType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 13 goods flags, in table order; together with the 5 measures they form
# the goods feature vector.
GOODS_FLAGS = [
    "is_real", "is_alone_sale", "is_shipping", "is_delete", "is_best", "is_new", "is_hot",
    "sell_top", "is_promote", "start_sale", "is_wap", "isshow", "is_real_subscribe",
]
GOODS_MEASURES = ["goods_weight", "market_price", "shop_price", "integral", "sell_number"]
GOODS_FEATURES = GOODS_MEASURES + GOODS_FLAGS
GOODS_CATEGORICAL = ["category_id", "store_id", "goods_classify", "book_amount"]

EMBEDDING_DIMS = 32
EMBEDDING_COLUMNS = [f"emb_{i}" for i in range(EMBEDDING_DIMS)]

GOODS_SNAPSHOT = _struct(
    ("goods_id", _L), ("dt", _S), ("category_id", _S), ("store_id", _S),
    ("goods_classify", _S), ("book_amount", _I), ("goods_name", _S), ("goods_weight", _S),
    ("market_price", _MONEY), ("shop_price", _MONEY), ("integral", _I), ("sell_number", _L),
    *[(f, _I) for f in GOODS_FLAGS],
    ("updated_at", _TS),
)

SHOP_EVENTS = _struct(
    ("event_id", _L), ("user_id", _L), ("goods_id", _L), ("action", _S), ("qty", _I),
    ("price", _MONEY), ("platform", _S), ("session_id", _S), ("referrer", _S),
    ("ts", _TS), ("ingested_at", _TS),
)

VID_CATALOG = _struct(
    ("vid", _S), ("title", _S), ("source", _S), ("category", _S), ("vip", _I), ("area", _S),
    ("play_count", _L), ("score", _D), ("hot", _D), ("updated_at", _TS),
)

VID_EPISODES = _struct(
    ("episode_id", _L), ("vid", _S), ("episode", _I), ("dur", _L), ("episode_title", _S),
    ("published_at", _TS),
)

VID_EMBEDDINGS = _struct(
    ("vid", _S), ("category", _S), *[(c, _F) for c in EMBEDDING_COLUMNS], ("day", _S),
)

VID_PLAYS = _struct(
    ("play_id", _L), ("did", _S), ("vid", _S), ("episode", _I), ("watch_seconds", _I),
    ("ts", _TS), ("ingested_at", _TS),
)

VID_RECALL = _struct(
    ("did", _S), ("vid", _S), ("method", _S), ("rating", _D), ("generated_at", _TS),
)

VID_REPLACEMENTS = _struct(
    ("vid_from", _S), ("vid_to", _S), ("reason", _S), ("created_at", _TS),
)

VID_LISTS = _struct(
    ("vid", _S), ("list_name", _S), ("note", _S), ("added_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "goods_snapshot": GOODS_SNAPSHOT,
    "shop_events": SHOP_EVENTS,
    "vid_catalog": VID_CATALOG,
    "vid_episodes": VID_EPISODES,
    "vid_embeddings": VID_EMBEDDINGS,
    "vid_plays": VID_PLAYS,
    "vid_recall": VID_RECALL,
    "vid_replacements": VID_REPLACEMENTS,
    "vid_lists": VID_LISTS,
}
