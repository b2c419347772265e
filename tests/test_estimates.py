"""Tests for non-deterministic queries: estimates are checked against exact results, models against held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import FileStreamSource, frame, ms, rows, view
from tillstream.models import propensity
from tillstream.models.recommendations import HitRateReport, Recommender
from tillstream.models.segments import segment_buyers
from tillstream.operators import inner_products
from tillstream.queries import activity, insights, sales, traffic
from tillstream.queries.shared_sql import VIEW_CTES, format_local_time, parse_date
from tillstream.queries.traffic_sql import VISIT_TABLE
from tillstream.schemas import ORDER_HEADER, PAGE_VIEW
from tillstream.sources.tables import read_table
from tillstream.streaming.heavy_devices import read_heavy_devices, start_heavy_devices
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, await_termination
from tillstream.warehouse.sketches import ActiveDeviceSketches

ORDER_DAY = parse_date("order_info.create_time[:10]")
CUTOFF_MS = ms("2024-06-12")


def test_daily_dedup_emits_each_on_time_device_day_once(spark, odd_shop):
    entries_sql = f"WITH {VIEW_CTES} SELECT dt, mid, log_id FROM timely WHERE last_page_id IS NULL AND mid IS NOT NULL"
    on_time = set(odd_shop.rows(entries_sql))
    emitted = rows(activity.stream_daily_dedup(spark, odd_shop.path))
    assert set(emitted) <= on_time
    assert [row[:2] for row in emitted] == sorted({row[:2] for row in on_time})


def test_rolling_active_estimates_are_close_to_exact_counts(spark, large_shop):
    estimates = rows(activity.approx_rolling_actives(spark, large_shop.path))
    device_days = large_shop.rows(f"WITH {VIEW_CTES} SELECT dt::DATE, mid FROM firsts")
    assert len(estimates) == 32
    for end, *window_estimates in estimates:
        for days, estimate in zip((1, 7, 30), window_estimates):
            exact = len(
                {
                    mid
                    for day, mid in device_days
                    if 0 <= (date.fromisoformat(end) - day).days < days
                }
            )
            assert abs(estimate - exact) <= 0.03 * exact


def test_sketches_merge_across_loads(spark, tmp_path):
    sketches = ActiveDeviceSketches(spark, str(tmp_path))
    sketches.add(
        frame(
            spark, PAGE_VIEW, [view(1, "a", "2024-06-01"), view(2, "b", "2024-06-02")]
        )
    )
    sketches.add(
        frame(spark, PAGE_VIEW, [view(1, "a", "2024-06-01"), view(3, "", "2024-06-01")])
    )
    estimates = sketches.rolling(date(2024, 5, 31), date(2024, 6, 3))
    assert [row[1:3] for row in rows(estimates)] == [(0, 0), (2, 2), (1, 3), (0, 3)]


@pytest.mark.parametrize("tables", ["odd_shop", "large_shop"])
def test_dwell_quantiles_are_within_rank_error(spark, request, tables):
    shop = request.getfixturevalue(tables)
    dwell_times = defaultdict(list)
    dwell_sql = "SELECT DISTINCT log_id, page_id, version_code, during_time FROM page_log WHERE during_time > 0 ORDER BY 4"
    for _, page, version, dwell_time in shop.rows(dwell_sql):
        dwell_times[page, version, False].append(dwell_time)
        dwell_times[page, None, True].append(dwell_time)
    estimates = rows(traffic.approx_dwell_quantiles(spark, shop.path))
    assert len(estimates) == len(dwell_times)
    for *group, view_count, p50, p90, p99 in estimates:
        values = dwell_times[tuple(group)]
        assert view_count == len(values) and p50 <= p90 <= p99
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            min_rank = bisect_left(values, estimate)
            max_rank = bisect_right(values, estimate)
            assert min_rank < max_rank
            assert (
                min_rank <= (quantile + 0.002) * view_count + 1
                and max_rank >= (quantile - 0.002) * view_count - 1
            )


def assert_heavy_hitters(actual, exact_counts):
    daily_totals = Counter()
    for (day, _), count in exact_counts.items():
        daily_totals[day] += count
    reported_keys = [(day, mid) for day, mid, _, _ in actual]
    assert len(set(reported_keys)) == len(reported_keys)
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    } <= set(reported_keys)
    for day, mid, estimate, day_rows in actual:
        assert day_rows == daily_totals[day]
        assert exact_counts[day, mid] >= 0.005 * day_rows
        assert abs(estimate - exact_counts[day, mid]) <= 0.0025 * day_rows


def test_heavy_device_estimates_are_within_error_bounds(spark, odd_shop):
    counts_sql = f"SELECT {format_local_time('epoch_ms(arrived_at)')}, mid, count(*) FROM page_log WHERE mid NOT NULL GROUP BY ALL"
    exact_counts = {(day, mid): count for day, mid, count in odd_shop.rows(counts_sql)}
    assert_heavy_hitters(
        rows(traffic.approx_heavy_devices(spark, odd_shop.path)), exact_counts
    )


def test_heavy_devices_with_more_devices_than_counters(spark, tmp_path):
    source, sent_mids = FileStreamSource(tmp_path / "inbox", PAGE_VIEW), []
    for batch in range(3):
        mids = (
            [f"once-{batch}-{n}" for n in range(9000)]
            + ["steady"] * 96
            + ["light"] * 45
            + [f"burst{batch}"] * 290
        )
        source.send(*(view(0, mid, "2024-06-01") for mid in mids))
        await_termination(
            start_heavy_devices(
                spark,
                source.path,
                str(tmp_path),
                f"{tmp_path}/progress",
                trigger=AVAILABLE_NOW_TRIGGER,
            )
        )
        sent_mids += mids
    assert_heavy_hitters(
        rows(read_heavy_devices(spark, str(tmp_path))),
        Counter(("2024-06-01", mid) for mid in sent_mids),
    )


def test_word_search_matches_phones_and_includes_cases_only_in_fine_mode(
    spark, large_shop
):
    def get_line_ids(condition):
        brand_sql = "SELECT DISTINCT id FROM order_detail WHERE sku_name LIKE '%岚舟%'"
        return large_shop.rows(f"{brand_sql} AND {condition} ORDER BY 1")

    actual = rows(
        sales.dictionary_word_search(spark, large_shop.path),
        "segmentation",
        "detail_id",
    )
    assert [(line_id,) for mode, line_id in actual if mode == "fine"] == get_line_ids(
        "sku_name LIKE '%手机%'"
    )
    assert [(line_id,) for mode, line_id in actual if mode == "coarse"] == get_line_ids(
        "replace(sku_name, '手机壳', '') LIKE '%手机%'"
    )


class TestPropensity:
    def test_holdout_scores_meet_auc_and_calibration_thresholds(
        self, spark, large_shop
    ):
        scored_df = insights.purchase_propensity(spark, large_shop.path)
        ids, paid, probability = map(np.array, zip(*rows(scored_df)))
        holdout = large_shop.rows(
            f"SELECT session_id FROM ({VISIT_TABLE}) WHERE start_ts >= {CUTOFF_MS} ORDER BY 1"
        )
        assert list(ids) == [session_id for (session_id,) in holdout]
        assert 0 <= probability.min() and probability.max() <= 1
        auc = (np.sign(probability[paid][:, None] - probability[~paid]).mean() + 1) / 2
        assert auc >= 0.65
        assert abs(probability.mean() - paid.mean()) <= 0.02
        assert propensity.evaluate_scores(scored_df).auc == pytest.approx(
            auc, abs=0.005
        )

    def test_features_do_not_leak_future_data(self, spark, odd_shop):
        views_df = read_table(spark, odd_shop.path, "page_log")
        is_past = col("ts") <= ms("2024-06-18 00:30")

        def collect_past_features(df):
            visits_df = propensity.build_visit_features(df).withColumnRenamed(
                "start_ts", "ts"
            )
            return rows(visits_df.where(is_past).drop("paid_ts"))

        assert collect_past_features(views_df) == collect_past_features(
            views_df.where(is_past)
        )

    def test_empty_training_set_returns_default_score(self, spark):
        views_df = frame(
            spark, PAGE_VIEW, [view(1, "a", "2024-06-13", page_id="payment")]
        )
        scored_df = propensity.score_visits(views_df, CUTOFF_MS)
        assert rows(scored_df) == [(1, True, 0.5)]
        assert propensity.evaluate_scores(scored_df).auc is None


class TestRecommendations:
    def test_outperforms_best_seller_baseline_on_holdout(self, spark, large_shop):
        train_skus = defaultdict(set)
        test_skus = defaultdict(set)
        recs_by_user = defaultdict(list)
        for user, sku, day in large_shop.rows(
            f"SELECT user_id, sku_id, min({ORDER_DAY}) AS day "
            "FROM order_info JOIN order_detail ON order_id = order_info.id "
            "WHERE user_id NOT NULL AND sku_id NOT NULL GROUP BY ALL HAVING day NOT NULL"
        ):
            (train_skus if day < date(2024, 6, 17) else test_skus)[user].add(sku)
        buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
        ranked_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
        for user, *rec in rows(
            insights.product_recommendations(spark, large_shop.path)
        ):
            recs_by_user[user].append(rec)

        assert recs_by_user.keys() == train_skus.keys()
        hits = baseline_hits = 0
        for user, recs in recs_by_user.items():
            ranks, skus, scores = zip(*recs)
            assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
                scores, reverse=True
            )
            assert (
                len({sku for sku in skus if sku in buyer_counts} - train_skus[user])
                == 10
            )
            best_sellers = [
                sku
                for sku in ranked_skus[: 10 + len(train_skus[user])]
                if sku not in train_skus[user]
            ][:10]
            hits += not test_skus[user].isdisjoint(skus)
            baseline_hits += not test_skus[user].isdisjoint(best_sellers)
        assert hits >= 1.3 * baseline_hits

    def test_recommends_remaining_skus_when_user_bought_nearly_all(self, spark):
        train_day = date(2024, 6, 1)
        test_day = date(2024, 6, 18)
        purchases = [(1, sku, train_day) for sku in range(40)] + [
            (2, 98, train_day),
            (2, 99, train_day),
            (1, 99, test_day),
        ]
        model = Recommender(
            frame(spark, "user_id long, sku_id long, day date", purchases),
            date(2024, 6, 17),
        )
        recs_df = model.recommend()
        assert rows(recs_df, "user_id", "sku_id") == [
            (1, 98),
            (1, 99),
            *((2, sku) for sku in range(10)),
        ]
        assert model.evaluate(recs_df) == HitRateReport(
            test_users=1, hits=1, best_seller_hits=1
        )

    def test_learns_last_sku_in_long_purchase_history(self, spark):
        skus_by_user = {
            user: range(1, 10) if user < 50 else range(20, 29) for user in range(150)
        } | {999: range(1, 9)}
        purchases = [
            (user, sku, date(2024, 6, 1))
            for user, skus in skus_by_user.items()
            for sku in skus
        ]
        model = Recommender(
            frame(spark, "user_id long, sku_id long, day date", purchases),
            date(2024, 6, 17),
        )
        assert rows(model.recommend(1).where("user_id = 999"), "sku_id") == [(9,)]

    def test_long_tail_skus_are_not_scored_for_every_user(self, spark, monkeypatch):
        scored_pairs = spark.sparkContext.accumulator(0)
        original_scores = inner_products._scores

        def count_and_score(queries, candidates):
            scored_pairs.add(len(queries) * len(candidates))
            return original_scores(queries, candidates)

        monkeypatch.setattr(inner_products, "_scores", count_and_score)
        popular_skus = np.random.default_rng(0).integers(0, 200, (6000, 5)).tolist()
        skus_by_user = {
            user: {*skus, 1000 + user} for user, skus in enumerate(popular_skus)
        }
        purchases = [
            (user, sku, date(2024, 6, 1))
            for user, skus in skus_by_user.items()
            for sku in skus
        ]
        model = Recommender(
            frame(spark, "user_id long, sku_id long, day date", purchases),
            date(2024, 6, 17),
        )
        assert model.recommend().count() == 6000 * 10
        assert 0 < scored_pairs.value < 6000 * 6200 / 10


class TestSegments:
    def test_segments_are_compact_clusters_of_exact_rfm_metrics(
        self, spark, large_shop
    ):
        actual = rows(insights.buyer_segments(spark, large_shop.path))
        expected_rfm = large_shop.rows(
            f"SELECT user_id, DATE '2024-06-19' - max({ORDER_DAY}), count(*), round(sum(coalesce(total_amount, 0)), 2) "
            "FROM (SELECT DISTINCT * FROM order_info) order_info "
            f"WHERE user_id NOT NULL AND {ORDER_DAY} < '2024-06-19' GROUP BY 1 ORDER BY 1"
        )
        assert [row[:4] for row in actual] == expected_rfm
        points = np.array(
            [[math.log1p(max(value, 0)) for value in row[1:]] for row in expected_rfm]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        segments = np.array([row[4] for row in actual])
        assert set(segments) == set(range(5))
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
        assert (
            squared_distances[np.arange(len(points)), segments].sum()
            <= 0.4 * (points**2).sum()
        )

    def test_identical_buyers_share_one_segment(self, spark):
        headers = [
            {"id": user, "user_id": user, "create_time": "2024-06-01 10:00:00"}
            for user in range(3)
        ]
        assert (
            rows(
                segment_buyers(frame(spark, ORDER_HEADER, headers), date(2024, 6, 19)),
                "segment",
            )
            == [(0,)] * 3
        )
