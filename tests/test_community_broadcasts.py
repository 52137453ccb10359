"""Test that community detection keeps edges and labels distributed across all iterations."""

from __future__ import annotations

from playmart.discovery.communities import find_artist_communities
from playmart.model import SONGPLAYS
from tests.support import bag, create_df, measured


def test_community_detection_and_labelling_use_no_broadcasts(spark):
    rows = [
        {"user_id": u, "artist_id": f"{u % 2}-{a}"} for u in range(8) for a in range(3)
    ]
    with measured(spark) as metrics:
        actual = bag(find_artist_communities(create_df(spark, SONGPLAYS, rows)))
    assert actual == bag(
        (f"{g}-{a}", f"{g}-0", 3, 4, 1.0) for g in range(2) for a in range(3)
    )
    assert metrics.broadcasts == 0
