"""Small made-up feeds for unit tests."""

from __future__ import annotations

CARD = "user_id string, time bigint, content_card_id string, campaign_id string"
SENDS_SOURCE = CARD + ", device_id string"
PURCHASES = "user_id string, time bigint, product_id string, properties string"
BEHAVIORS = "user_id string, time bigint, properties string, ad_id string"


def card_rows(users, campaign="c1", start=1_700_000_000):
    return [(u, start + i, f"card{i}", campaign) for i, u in enumerate(users)]


def pair_rows(pairs, start=1_700_000_000):
    return [(u, start + i, "card", c) for i, (c, u) in enumerate(pairs)]


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
