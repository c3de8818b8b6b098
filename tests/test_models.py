"""Test models on held-out data, against brute-force reference implementations, and for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.rows import (
    parse_timestamp,
    contact_add_row,
    traffic_row,
    day,
    event_row,
    in_store_campaign_row,
    order_line_row,
    member_row,
    member_link_row,
    tag_change_row,
)
from tests.support import (
    assert_rows,
    run_duckdb_query,
    get_query_test_params,
    collect_sorted_rows,
)
from tillmark import Sources
from tillmark.estimates import queries as estimates
from tillmark.models import queries
from tillmark.models.journeys import count_journey_transitions, removal_effects
from tillmark.models.member_value import forecast_member_value
from tillmark.models.propensity import (
    FEATURES,
    fit_propensity,
    build_new_member_features,
    score_new_members,
)
from tillmark.models.traffic_forecast import forecast_traffic
from tillmark.models.uplift import member_uplift
from tillmark.run import Run
from tillmark.vocabulary import REGISTRATION


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.mark.parametrize("query", get_query_test_params(queries, estimates))
def test_empty_tables_return_empty_results(spark, tables, query):
    assert query(spark, tables()).collect() == []


def test_propensity_auc_and_calibration_on_held_out_members(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    scored_df = queries.conversion_propensity(
        spark, data_dir, target=str(tmp_path / "model")
    )
    assert_rows(
        scored_df.drop("probability"),
        run_duckdb_query(data_dir, "FROM ${recruit_outcomes}"),
    )
    scores = to_pandas(scored_df)
    assert scores.probability.between(0, 1).all()
    assert roc_auc(scores.bought, scores.probability) >= 0.6
    assert scores.probability.mean() == pytest.approx(scores.bought.mean(), abs=0.05)
    assert len(list(tmp_path.glob("model/fit-*/metadata"))) == 1


def test_propensity_features_exclude_data_arriving_at_or_after_signup(spark, tables):
    arrival_at_signup = {
        "received_at": parse_timestamp("08-02 12:00"),
        "loaded_at": parse_timestamp("08-02 12:00"),
    }
    data_dir = tables(
        campaign_calendar=[in_store_campaign_row("SUB1", "08-01", "08-05")],
        members=[member_row("1", "08-02 12:00")],
        identities=[member_link_row("g", "1")],
        event_log=[
            contact_add_row("g", "08-01 09:00", unionId="u", code_name="OR1-door"),
            contact_add_row("g", "08-01 10:00", unionId="u", code_name="OR1-booth")
            | arrival_at_signup,
            event_row("view", "g", "08-01") | arrival_at_signup,
        ],
        tag_changes=[
            tag_change_row("u", "known", "08-01"),
            tag_change_row("u", "unknown", "08-02") | arrival_at_signup,
        ],
        order_lines=[
            order_line_row("A", "1", "08-01") | arrival_at_signup,
            order_line_row("B", "1", "08-15"),
        ],
    )
    features_df = build_new_member_features(Sources(spark, data_dir))
    assert collect_sorted_rows(
        features_df, "spot", "channel", "browsing", "earlier_lines", "bought"
    ) == [("door", "known", 0, 0, 1)]


def test_propensity_ignores_purchases_arriving_after_cutoff_until_refit(
    spark, tmp_path
):
    new_members_df = spark.range(200).selectExpr(
        "id AS member_number",
        "TIMESTAMP_NTZ '2023-08-01' AS join_time",
        "if(id < 50, TIMESTAMP_NTZ '2023-08-31 23:59:59', TIMESTAMP_NTZ '2023-09-01') AS purchase_known_at",
        "1 AS bought",
        *(f"'alike' AS {feature}" for feature in FEATURES),
    )
    fit_propensity(new_members_df, day("09-01"), str(tmp_path / "model"))
    assert score_new_members(
        new_members_df, str(tmp_path / "model")
    ).first().probability == pytest.approx(0.25, abs=0.01)
    fit_propensity(new_members_df, day("09-02"), str(tmp_path / "model"))
    assert (
        score_new_members(new_members_df, str(tmp_path / "model")).first().probability
        > 0.95
    )


def test_venue_inference_auc_on_held_out_contact_adds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored_df = queries.contact_venue_inference(spark, data_dir)
    assert_rows(
        scored_df.drop("probability"),
        run_duckdb_query(data_dir, "FROM ${adds_to_infer}"),
    )
    scores = to_pandas(scored_df)
    assert scores.probability.between(0, 1).all()
    assert roc_auc(scores.dropna().is_offsite, scores.dropna().probability) >= 0.7


def test_member_value_predicts_held_out_sales_without_leakage(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    origin = date(2023, 10, 31)
    forecast_df = queries.member_value_forecast(spark, data_dir)
    assert_rows(
        forecast_df.drop("predicted_sales"),
        run_duckdb_query(data_dir, "FROM ${later_member_sales}"),
    )
    values = to_pandas(forecast_df).astype(float)
    assert values.predicted_sales.between(0, 1e9).all()
    assert values.predicted_sales.rank().corr(values.actual_sales.rank()) >= 0.4
    assert values.predicted_sales.sum() == pytest.approx(
        values.actual_sales.sum(), rel=0.4
    )

    sources = Sources(spark, data_dir)
    lines = sources.order_lines
    members = sources.members
    train_dfs = lines.where(lines.date_id < origin), members.where(
        members.join_time.cast("date") < origin
    )
    assert_rows(
        forecast_member_value(*train_dfs, origin).drop("actual_sales"),
        forecast_df.drop("actual_sales"),
    )


@pytest.mark.parametrize("came_back", [[], ["07-20"]])
def test_member_value_ranks_buyers_by_purchase_history_on_small_sample(
    spark, tables, came_back
):
    visits = {
        "1": ["01-05"],
        "2": ["02-01", "05-01", *came_back],
        "3": ["08-01", "08-10", "08-20", "08-30"],
    }
    sources = Sources(
        spark,
        tables(
            order_lines=[
                order_line_row("o", buyer, dt)
                for buyer in visits
                for dt in visits[buyer]
            ]
        ),
    )
    forecast_df = forecast_member_value(
        sources.order_lines, sources.members, day("09-01")
    )
    lapsed, occasional, regular = (row[-1] for row in collect_sorted_rows(forecast_df))
    assert 0 < lapsed < occasional < regular < 100


def test_segmentation_converges_to_compact_clusters(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    segments_df = queries.member_segments(spark, data_dir)
    assert_rows(
        segments_df.drop("segment"), run_duckdb_query(data_dir, "FROM ${buyer_habits}")
    )
    buyers = to_pandas(segments_df)
    points = np.column_stack(
        [
            np.log1p(buyers[["recency_days", "purchase_days", "units"]]),
            buyers.campaign_share,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(buyers.segment) == set(range(6))
    centroids = np.array(
        [points[buyers.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.97
    assert ((points - centroids[buyers.segment]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_traffic_forecast_beats_flat_baseline_without_leakage(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    origin = date(2024, 1, 1)
    forecast_df = queries.traffic_forecast(spark, data_dir)
    baseline = run_duckdb_query(data_dir, "FROM ${flat_traffic_forecast}")
    assert_rows(forecast_df.drop("forecast"), [row[:3] for row in baseline])

    def total_absolute_error(rows: list[tuple]) -> float:
        return sum(
            abs(actual - predicted)
            for _, _, actual, predicted in rows
            if actual is not None
        )

    assert to_pandas(forecast_df).forecast.between(0, 1e9).all()
    assert total_absolute_error(
        collect_sorted_rows(forecast_df)
    ) <= 0.75 * total_absolute_error(baseline)
    sources = Sources(spark, data_dir)
    train_only_forecast_df = forecast_traffic(
        sources.store_daily.where(col("date_id") < origin),
        sources.campaign_calendar,
        origin,
    )
    assert_rows(
        train_only_forecast_df.drop("actual_traffic"),
        forecast_df.drop("actual_traffic"),
    )


@pytest.mark.parametrize("is_sample", [True, False])
def test_suggestions_exclude_purchased_products_and_beat_popularity_baseline(
    spark, data_root, messy_dir, is_sample
):
    data_dir = f"{data_root}/sf0.01" if is_sample else messy_dir
    history = defaultdict(set)
    holdout = defaultdict(set)
    suggestions = defaultdict(list)
    purchases_sql = (
        "SELECT member_number, sku_code, date_id FROM ${sale_lines} WHERE purchase"
    )
    for buyer, product, purchase_date in run_duckdb_query(
        data_dir, f"{purchases_sql} AND member_number >= 0 AND sku_code IS NOT NULL"
    ):
        (history if purchase_date < date(2023, 11, 1) else holdout)[buyer].add(product)
    for buyer, rank, product in sorted(
        queries.member_product_suggestions(spark, data_dir).collect()
    ):
        suggestions[buyer].append(product)
        assert rank == len(set(suggestions[buyer]))

    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    assert suggestions.keys() <= history.keys()
    hits = baseline_hits = 0
    for buyer, products in history.items():
        candidates = [product for product in best_sellers if product not in products]
        assert len(suggestions[buyer]) == min(10, len(candidates)) and set(
            suggestions[buyer]
        ) <= set(candidates)
        hits += not holdout[buyer].isdisjoint(suggestions[buyer])
        baseline_hits += not holdout[buyer].isdisjoint(candidates[:10])
    assert hits >= baseline_hits * (1.3 if is_sample else 1)


@pytest.mark.parametrize(("lifts", "differ"), [((3, 1), True), ((2, 2), False)])
def test_uplift_detects_heterogeneity_and_uses_full_history(
    spark, tables, lifts, differ
):
    rng = Random(11)
    dates = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(1000)]
    periods = [dates[start : start + 50] for start in range(100, 1000, 200)]
    calendar = [
        in_store_campaign_row(
            "s", "01-01", "01-01", event_start_dt=days[0], event_end_dt=days[-1]
        )
        for days in periods
    ]
    campaign_days = {dt for days in periods for dt in days}
    true_lifts = pd.Series(
        [
            lifts[member_number % 2] if member_number < 120 else 1
            for member_number in range(240)
        ]
    )
    lines = [
        order_line_row("o", str(member_number), "01-01", date_id=dt)
        for member_number, lift in true_lifts.items()
        for dt in dates
        if rng.random() < 0.08 * (lift if dt in campaign_days else 1)
    ]
    members = [
        member_row(str(n), "01-01", "OR1" if n < 120 else "OR2") | {"join_time": None}
        for n in range(240)
    ]
    sources = Sources(
        spark, tables(campaign_calendar=calendar, order_lines=lines, members=members)
    )

    uplift_df = member_uplift(
        sources.order_lines,
        sources.members,
        sources.campaign_calendar,
        date(2022, 9, 27),
    )
    results = to_pandas(uplift_df).set_index("member_number").sort_index()
    assert (results.campaign_visits + results.ordinary_visits).sum() == len(lines)
    assert (
        true_lifts.between(results.lift_low * 0.999, results.lift_high * 1.001)[
            :120
        ].mean()
        >= 0.85
    )
    assert results.ranking_z[0] > 4 if differ else abs(results.ranking_z[0]) < 2


def test_uplift_identifies_responders_and_controls_for_seasonality(spark, tables):
    rng = Random(7)
    dates = [day("01-01") + timedelta(days=offset) for offset in range(240)]
    campaign = in_store_campaign_row("SUB1", "05-01", "07-19")
    lines = []
    for member_number in range(300):
        for dt in dates:
            # Seasonality doubles all purchase rates during the campaign; members 0-49 get a further 3x lift.
            in_season = campaign["event_start_dt"] <= dt <= campaign["event_end_dt"]
            if rng.random() < 0.08 * (
                (6 if member_number < 50 else 2) if in_season else 1
            ):
                lines.append(
                    order_line_row("o", str(member_number), "01-01", date_id=dt)
                )
    members = [
        member_row(str(member_number), "01-01", "OR1" if member_number < 150 else "OR2")
        for member_number in range(301)
    ]
    sources = Sources(
        spark, tables(campaign_calendar=[campaign], order_lines=lines, members=members)
    )

    uplift_df = member_uplift(
        sources.order_lines, sources.members, sources.campaign_calendar, dates[-1]
    )
    results = to_pandas(uplift_df).set_index("member_number").sort_index()
    assert len(results) == 301 and results.notna().all(axis=None)
    responders = results.iloc[:50]
    non_responders = results.iloc[50:150]
    assert responders.lift_ratio.median() == pytest.approx(3, rel=0.2)
    assert non_responders.lift_ratio.median() == pytest.approx(1, abs=0.2)
    assert responders.uplift_per_day.quantile(
        0.1
    ) > non_responders.uplift_per_day.quantile(0.9)


def reference_counterfactual(data_dir: str) -> list[tuple]:
    """Fit the dense Poisson model with Newton's method, using the design matrix rank to determine connectivity."""
    traffic = {
        (store, dt): n
        for store, dt, n in run_duckdb_query(
            data_dir, "FROM ${store_day_traffic} WHERE traffic > 0"
        )
    }
    campaign_days = run_duckdb_query(data_dir, "FROM ${campaign_days}")
    control_cells = sorted(traffic.keys() - {row[1:] for row in campaign_days})
    index = {
        factor: position
        for position, factor in enumerate(
            {factor for cell in traffic for factor in cell}
        )
    }
    indicator = np.eye(len(index))
    design = np.array(
        [indicator[index[store]] + indicator[index[dt]] for store, dt in control_cells]
    )
    observed = np.array([traffic[cell] for cell in control_cells])
    gram_pinv = np.linalg.pinv(design.T @ design, rcond=1e-10)
    log_effects = gram_pinv @ design.T @ np.log(observed)
    projection = gram_pinv @ design.T @ design
    for _ in range(80):
        fitted = np.exp(design @ log_effects)
        step = np.linalg.lstsq(
            design.T * fitted @ design, design.T @ (observed - fitted), rcond=1e-13
        )[0]
        log_effects += step / max(1, np.abs(step).max())
    totals = defaultdict(lambda: np.zeros(3))
    for name, store, dt in campaign_days:
        if name is not None and (store, dt) in traffic:
            design_row = indicator[index[store]] + indicator[index[dt]]
            if np.allclose(projection @ design_row, design_row, atol=1e-6):
                totals[name] += 1, traffic[store, dt], np.exp(design_row @ log_effects)
    return [
        (name, int(days), int(actual), predicted, actual / predicted)
        for name, (days, actual, predicted) in totals.items()
    ]


def test_counterfactual_traffic_matches_reference_on_messy_data(spark, messy_dir):
    assert_rows(
        queries.traffic_counterfactual(spark, messy_dir),
        reference_counterfactual(messy_dir),
    )


def test_counterfactual_traffic_converges_with_extreme_outliers(spark, tables):
    rows = [
        traffic_row(f"08-{n:02}", 20 + n * store % 7, f"S{store}")
        for n in range(1, 13)
        for store in range(4)
    ]
    spikes = [traffic_row("08-02", 10**7, "S1"), traffic_row("08-09", 10**7, "S0")]
    calendar = [
        in_store_campaign_row("early", "08-01", "08-03", store="S0"),
        in_store_campaign_row("late", "08-08", "08-10", store="S1"),
    ]
    data_dir = tables(store_daily=rows + spikes, campaign_calendar=calendar)
    assert_rows(
        queries.traffic_counterfactual(spark, data_dir),
        reference_counterfactual(data_dir),
    )


def test_counterfactual_traffic_handles_sparse_overlap_and_skips_disconnected_days(
    spark, tables
):
    rng = Random(2)
    chain_rows = [
        traffic_row(f"08-{n + offset:02}", rng.randint(5, 500), f"S{n}")
        for n in range(1, 16)
        for offset in range(3)
    ]
    disconnected_rows = [
        traffic_row("09-01", 7, "F"),
        traffic_row("09-02", 9, "G"),
        traffic_row("09-01", 3, "G"),
    ]
    campaigns = {
        "along": ("08-17", "S1"),
        "across": ("09-01", "S1"),
        "within": ("09-02", "F"),
        "alone": ("10-01", "S1"),
    }
    data_dir = tables(
        store_daily=[
            *chain_rows,
            *disconnected_rows,
            *(traffic_row(dt, 100, store) for dt, store in campaigns.values()),
        ],
        campaign_calendar=[
            in_store_campaign_row(name, dt, dt, store=store)
            for name, (dt, store) in campaigns.items()
        ],
    )
    expected = reference_counterfactual(data_dir)
    assert {row[0] for row in expected} == {"along", "within"}
    assert_rows(queries.traffic_counterfactual(spark, data_dir), expected)


def test_removal_effects_match_solving_markov_chain_per_removal(spark, messy_dir):
    transitions, visits = Counter(), Counter()
    for (keys,) in run_duckdb_query(messy_dir, "FROM ${visitor_event_keys}"):
        journey = [
            "<start>",
            *(
                keys[: keys.index(REGISTRATION) + 1]
                if REGISTRATION in keys
                else [*keys, "<loss>"]
            ),
        ]
        transitions.update(pairwise(journey))
        visits.update(journey[:-1])

    def conversion_probability(removed_state: str | None) -> float:
        probabilities = Counter()
        for _ in range(500):
            previous = probabilities
            probabilities = Counter({REGISTRATION: 1.0})
            for (source, target), count in transitions.items():
                probabilities[source] += (
                    count
                    / visits[source]
                    * previous[target]
                    * (target != removed_state)
                )
        return probabilities["<start>"]

    baseline = conversion_probability(None)
    expected = [
        (
            key,
            visits[key],
            baseline,
            conversion_probability(key),
            conversion_probability(key) / baseline,
        )
        for key in visits.keys() - {"<start>"}
    ]
    transitions_df = count_journey_transitions(
        Sources(spark, messy_dir).event_log, Run()
    )
    assert_rows(removal_effects(transitions_df), expected)


def test_removal_effects_with_hundreds_of_rare_event_types(spark):
    rng, transitions = Random(5), Counter()
    for visitor in range(600):
        pages = [
            f"page {(visitor + offset) % 250}" for offset in range(rng.randrange(3))
        ]
        transitions.update(
            pairwise(
                [None, "home", *pages, *rng.choice([[], ["home"], [REGISTRATION]])]
            )
        )
    states = sorted({target for _, target in transitions} - {REGISTRATION})
    count_matrix = np.array(
        [
            [transitions[source, target] for target in [*states, REGISTRATION]]
            for source in states
        ]
    )
    visits = count_matrix[:, :-1].sum(axis=0) + [
        transitions[None, state] for state in states
    ]

    def conversion_probability(removed_state: str | None) -> float:
        transition_matrix = (
            count_matrix
            / visits[:, None]
            * (np.array(states) != removed_state)[:, None]
        )
        return np.linalg.solve(
            np.eye(len(states)) - transition_matrix[:, :-1], transition_matrix[:, -1]
        )[states.index("home")]

    transitions_df = spark.createDataFrame(
        [(*transition, n) for transition, n in transitions.items()],
        "source string, target string, steps long",
    )
    actual = collect_sorted_rows(
        removal_effects(transitions_df), "event_key", "probability_without"
    )
    assert len(states) > 200
    assert_rows(actual, [(state, conversion_probability(state)) for state in states])
