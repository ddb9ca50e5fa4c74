"""Links between artists through shared tracks, by hand."""

from __future__ import annotations

from encore.plans.collaborations import track_credits, winner_distance


def test_distance_from_winners(spark):
    rows = [(1, "t1", "Ana;Bo"), (2, "t2", "bo ;ANA"), (3, "t3", "Bo;Cy"), (4, "t4", "Cy;Di;;Cy"), (5, "t5", "Eve"), (6, "t6", "Fay;Gil"), (7, "t7", None), (8, "t1", "Eve;Ana")]
    credits = track_credits(spark.createDataFrame(rows, "row_id long, track_id string, artists string"))
    # Tracks of the same artists count as one group, whatever the order and spelling.
    assert credits.where("track_id IN ('t1', 't2')").select("artist_keys").distinct().count() == 1
    winners = spark.createDataFrame([("ana",), ("ana",), ("nobody",)], "artist_key string")
    found = {r["artist_key"]: (r["tracks"], r["hops"]) for r in winner_distance(credits, winners).collect()}
    assert found == {"ana": (2, 0), "bo": (3, 1), "cy": (2, 2), "di": (1, 3), "eve": (1, None), "fay": (1, None), "gil": (1, None)}
