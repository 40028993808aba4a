"""Click prediction: better than the average rate on later views, and blind to later clicks."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from engagekit.operators.prediction import click_probability
from engagekit.sources.feeds import read_feeds
from tests.conftest import sf_dir

CUT = datetime(2026, 6, 1, tzinfo=timezone.utc)


def test_prediction_beats_the_average_rate(spark):
    feeds = read_feeds(spark, sf_dir("sf0.1"))
    views, clicks = feeds["card_impressions"], feeds["card_clicks"]
    pair = ["user_id", "campaign_id"]
    clicked = clicks.select(*pair, F.lit(1).alias("clicked")).distinct()
    before = F.col("loaded_at") < F.lit(CUT)
    earlier = views.where(before).select(*pair).dropna().distinct()
    base = earlier.join(clicks.where(before).select(*pair).distinct(), pair).count() / earlier.count()
    found = click_probability(views, clicks, CUT).join(clicked, pair, "left").collect()
    assert len(found) == views.dropna(subset=pair).select(*pair).distinct().count() - earlier.count() > 1000

    def loss(chance):
        return -sum(math.log(chance(r) if r["clicked"] else 1 - chance(r)) for r in found) / len(found)

    assert loss(lambda r: r["click_probability"]) <= 0.97 * loss(lambda r: base)


def test_later_clicks_and_missing_history(spark, sf001):
    feeds = read_feeds(spark, sf001)
    views, clicks = feeds["card_impressions"], feeds["card_clicks"]
    early = clicks.where(F.col("loaded_at") < F.lit(CUT))
    whole, part = ({tuple(r) for r in click_probability(views, c, CUT).collect()} for c in (clicks, early))
    assert whole == part and all(0 < r[2] < 1 for r in whole)
    assert all(0 < r[2] < 1 for r in click_probability(views, clicks.limit(0), CUT).collect())
    start = datetime(2000, 1, 1, tzinfo=timezone.utc)
    assert {r["click_probability"] for r in click_probability(views, clicks, start).collect()} == {None}
