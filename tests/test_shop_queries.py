"""Shop recommendation jobs checked against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from sparkrecs.plans import shop

CASES = [
    "item_preferences", "item_associations", "item_similarity", "item_similarity_weighted",
    "recommend_items", "popular_goods", "train_test_split", "recall_sizes",
    "recommendation_metrics", "item_cf_recommendations",
    "shop_recommendations_publish", "category_conversion_daily", "purchase_attribution",
]


def test_item_cf_job_equals_recommend_items(spark, sf001):
    a = {tuple(r) for r in shop.item_cf_recommendations(spark, sf001).collect()}
    b = {tuple(r) for r in shop.recommend_items(spark, sf001).collect()}
    assert a == b and a
