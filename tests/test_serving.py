import datetime as dt


from churnlens.operators.serving import (answer_requests, profile_answers, profile_requests,
                                         recommendation_requests, request_status_counts, unknown_key_requests)
from churnlens.plans.joins import bounded, join_small, salted_join

T = dt.datetime(2024, 10, 1)
CELLS = [("7", "info", "name", b"Ann", T), ("7", "preferences", "personalized_recommendation", b" ", T),
         ("8", "preferences", "personalized_recommendation", b"We recommend more Drama content on your TV", T)]
U, R, K = "/api/user_behavior", "/api/recommendations", "/api/risk-level-results"
# Made-up request log: padded, zero-led, empty and missing keys, and one hot key.
REQUESTS = [(1, U, "7", None), (2, U, "007", None), (3, U, " 7", None), (4, U, "", None), (5, U, None, None),
            (6, R, "7", None), (7, R, "8", None), (8, R, "9", None), (9, K, None, "High Risk"),
            (10, K, None, ""), (11, K, None, "Nope"), (12, K, None, "Paused")] + \
           [(100 + i, U, "8", None) for i in range(50)]


def _cells(spark):
    return spark.createDataFrame(CELLS, "row_key string, family string, qualifier string, value binary, cell_ts timestamp_ntz")


def _requests(spark):
    return spark.createDataFrame([(i, T, r, k, lv, None) for i, r, k, lv in REQUESTS],
                                 "request_id bigint, requested_at timestamp_ntz, route string, user_key string, risk_level string, accept string")


def test_exact_text_keys(spark):
    got = {r.request_id: r.user_id for r in profile_requests(_requests(spark), _cells(spark)).collect()}
    assert got[1] == "7" and 2 not in got and 3 not in got and len(got) == 51
    recs = {r.request_id: r.recommendation for r in recommendation_requests(_requests(spark), _cells(spark)).collect()}
    assert recs == {6: "No recommendations available.", 7: "We recommend more Drama content on your TV"}


def test_status_counts_and_unknown_keys(spark):
    got = {(r.route, r.status): r.requests for r in request_status_counts(_requests(spark), _cells(spark)).collect()}
    assert got == {(U, 200): 51, (U, 404): 2, (U, 400): 2, (R, 200): 2, (R, 404): 1, (K, 200): 3, (K, 400): 1}
    assert sum(got.values()) == len(REQUESTS)
    unknown = {r.user_key: r.requests for r in unknown_key_requests(_requests(spark), _cells(spark)).collect()}
    assert unknown == {"007": 1, " 7": 1, "9": 1}


def test_answers(spark):
    totals = spark.createDataFrame([("High Risk", 6), ("Paused", None)], "risk_level string, total_count bigint")
    got = {r.request_id: (r.status, r.risk_total, r.recommendation)
           for r in answer_requests(_requests(spark), profile_answers(_cells(spark)), totals).collect()}
    assert got[9] == (200, 6, None) and got[11] == (200, 0, None) and got[12] == (200, None, None)
    assert got[10] == (400, None, None) and got[6] == (200, None, "No recommendations available.")
    assert got[8] == (404, None, None) and got[1] == (200, None, None) and got[4] == (400, None, None)


def test_salted_join_equals_plain_join(spark):
    # A key with most rows, a NULL key and keys missing on the small side.
    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(600)] + [(999, None)],
                                "id bigint, k string")
    small = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "k string, v int")
    for how in ("inner", "left"):
        want = sorted(tuple(r) for r in big.join(small, "k", how).select("id", "k", "v").collect())
        got = sorted(tuple(r) for r in salted_join(big, small, "k", "k", how, salt_columns=["id"],
                                                   hot_share=0.01, partitions=8).select("id", "k", "v").collect())
        assert got == want


def test_join_small_null_safe(spark):
    big = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "id int, k string")
    small = spark.createDataFrame([(None, 10), ("a", 20)], "k string, v int")
    got = sorted(tuple(r) for r in join_small(big, small, "k", "left", null_safe=True).select("id", "v").collect())
    assert got == [(1, 10), (2, 20), (3, None)]
    plan = join_small(big, small, "k", "left", null_safe=True)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_broadcast_only_within_bounds(spark):
    small = spark.createDataFrame([(i, "x" * 50) for i in range(100)], "k int, v string")
    assert bounded(small, max_rows=100)[1] is True
    assert bounded(small, max_rows=99)[1] is False
    assert bounded(small, max_rows=100, max_bytes=1000)[1] is False


def test_salted_join_handles_empty_and_keyless_inputs(spark):
    small = spark.createDataFrame([("a", 1)], "k string, v int")
    empty = spark.createDataFrame([], "id bigint, k string")
    assert salted_join(empty, small, "k", "k", "left", salt_columns=["id"]).count() == 0
    keyless = spark.createDataFrame([(i, None) for i in range(50)], "id bigint, k string")
    got = salted_join(keyless, small, "k", "k", "left", salt_columns=["id"], partitions=8)
    assert got.count() == 50 and got.where("v IS NOT NULL").count() == 0
