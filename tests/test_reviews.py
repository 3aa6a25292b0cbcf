"""Review reports on small hand-computed tables (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from segwatch.operators import reviews


def day(n: int) -> dt.date:
    return dt.date(2025, 3, n)


def test_each_order_gets_the_statement_in_force(spark):
    orders = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 9, 23), "A"), (2, dt.datetime(2025, 3, 10), "A"), (2, dt.datetime(2025, 3, 10), "A"),
         (3, dt.datetime(2025, 2, 1), "A"), (4, None, "A"), (5, dt.datetime(2025, 3, 9), None), (6, dt.datetime(2025, 3, 9), "B")],
        "order_id long, recorded_date timestamp_ntz, idnt_comp_fact string",
    )
    history = spark.createDataFrame(
        [("A", day(1), -5.0), ("A", day(1), None), ("A", day(10), 9.0), ("A", day(10), 8.0), ("A", None, 1.0),
         (None, day(1), 2.0), ("B", day(1), 4.0), ("B", day(5), None)],
        "idnt_comp_fact string, valid_from date, mtt_rk_12 double",
    )
    rows = [(r["order_id"], r["valid_from"], r["risk"]) for r in reviews.risk_in_force(orders, history).collect()]
    assert sorted(rows, key=lambda r: r[0]) == [
        (1, day(1), -5.0), (2, day(10), 8.0), (2, day(10), 8.0), (3, None, None), (4, None, None), (5, None, None),
        (6, day(5), None),
    ]


def test_scores_roll_up_to_single_values(spark):
    scored = spark.createDataFrame(
        [(day(1), "WEB", None, 2.0, False, False), (day(1), "WEB", "x", 6.0, False, False),
         (day(1), "APP", "x", 1.0, False, False), (day(1), "APP", "x", 99.0, True, False), (day(2), "APP", "", 0.0, False, False)],
        "day date, a string, b string, mse_auto double, is_padded boolean, is_edge boolean",
    )
    rows = {(r["day"], r["dimension"], r["value"]): r for r in reviews.scores_by_dimension(scored, ("a", "b")).collect()}
    web = rows[day(1), "a", "WEB"]
    assert (web["n_series"], web["mean_mse"], web["max_mse"], web["day_mean_mse"]) == (2, 4.0, 6.0, 3.0)
    assert rows[day(1), "b", None]["n_series"] == 1 and rows[day(2), "b", ""]["excess"] is None


def test_consecutive_alerts_are_one_episode(spark):
    listed = spark.createDataFrame(
        [(None, day(3), 1.0), (None, day(4), 5.0), (None, day(5), 5.0), (None, day(7), 2.0), ("x", day(4), 3.0)],
        "k string, day date, mse_auto double",
    )
    rows = {(r["k"], r["start_day"]): r for r in reviews.anomaly_episodes(listed, ("k",)).collect()}
    assert {k: r["n_days"] for k, r in rows.items()} == {(None, day(3)): 3, (None, day(7)): 1, ("x", day(4)): 1}
    first = rows[None, day(3)]
    assert (first["end_day"], first["peak_day"], first["peak_mse"]) == (day(5), day(4), 5.0)


def test_pair_moves_rank_falls_like_rises(spark):
    shares = spark.createDataFrame(
        [(1, "WEB", None, day(1), 7, 0.1, None, -4.0, 1.0), (1, "WEB", None, day(2), 7, 0.3, 0.5, 1.0, None),
         (1, "WEB", None, day(1), 8, 0.2, 0.2, 4.0, 0.0), (1, "WEB", None, day(1), 9, None, None, None, None)],
        "series_id int, a string, b string, day date, pair_id int, fs double, fp double, fs_n double, fp_n double",
    )
    flagged = spark.createDataFrame([(1, day(1))], "series_id int, day date")
    pairs = spark.createDataFrame([(7, "a", "b"), (8, "b", "a"), (9, "a", "b")], "pair_id int, col_1 string, col_2 string")
    rows = sorted(reviews.pair_moves(shares, flagged, pairs, ("a", "b")).collect(), key=lambda r: r["rank"])
    assert [(r["pair_id"], r["move"], r["val_1"], r["val_2"]) for r in rows] == [
        (7, 4.0, "WEB", None), (8, 4.0, None, "WEB"), (9, None, "WEB", None)
    ]
    assert (rows[0]["fs_usual"], rows[0]["fp_usual"]) == (0.2, 0.5)


def test_orders_of_the_cell_that_moved_most(spark):
    moves = spark.createDataFrame(
        [(day(1), 7, "a", "b", "WEB", "x", 3.0, 1), (day(1), 7, "a", "b", "WEB", "x", 3.0, 1),
         (day(1), 8, "a", "b", "APP", "x", 2.0, 2), (day(2), 7, "a", "b", "WEB", None, 1.0, 1), (day(3), 7, "a", "b", "WEB", "x", None, 1)],
        "day date, pair_id int, col_1 string, col_2 string, val_1 string, val_2 string, move double, rank int",
    )
    facts = spark.createDataFrame(
        [(1, day(1), "WEB", "x"), (1, day(1), "WEB", "x"), (2, day(1), "APP", "x"), (3, day(2), "WEB", None), (4, day(3), "WEB", "x")],
        "order_id long, day date, a string, b string",
    ).selectExpr("*", "CAST(day AS timestamp_ntz) AS recorded_date", "1.5 AS total_price_ttc", "'A' AS idnt_comp_fact")
    assert [r["order_id"] for r in reviews.cell_orders(facts, moves, ("a", "b")).collect()] == [1, 1]
