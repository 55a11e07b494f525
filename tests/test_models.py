"""Validate the trained models against brute-force reference solutions and held-out outcomes."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse import Landing, Run
from tallyhouse.models import activation, churn, segments
from tallyhouse.models.activation import activation_probability
from tallyhouse.plans.analyses import segment_users
from tallyhouse.queries import ads_sql, overview, store_sql, users
from tallyhouse.sources.schemas import SCHEMAS
from tests.builders import day, make_event, to_epoch_micros, utc_timestamp
from tests.support import connect_duckdb, rows


@pytest.mark.parametrize("block_moves", [1000, 1])
def test_activation_probability_matches_hand_computed_values(land, block_moves):
    journeys = {
        "u1": "a a b today_tab c",
        "u2": "a b",
        "u3": "a c c",
        "u4": "b today_tab",
        None: "c today_tab",
    }
    events = [
        make_event(user, name, f"04-20 10:0{i}")
        for user in journeys
        for i, name in enumerate(journeys[user].split())
    ]
    events_df = land(app_events=events * 2).read("app_events")
    assert rows(activation_probability(events_df, block_moves=block_moves)) == [
        ("a", 4, pytest.approx(4 / 9)),
        ("b", 3, pytest.approx(2 / 3)),
        ("c", 2, 0),
        ("today_tab", 2, 1),
    ]


def load_journey_events(land, journeys):
    start = utc_timestamp("04-20")
    events = [
        make_event(str(user), name, start + timedelta(seconds=position))
        for user, journey in enumerate(journeys)
        for position, name in enumerate(journey)
    ]
    return land(app_events=events).read("app_events")


def test_activation_probability_handles_cycles(land):
    events_df = load_journey_events(
        land,
        [
            journey.split()
            for journey in ["a b a", *["a b today_tab"] * 20, *["a"] * 20]
        ],
    )
    probabilities = dict(
        rows(activation_probability(events_df), "event_name", "probability")
    )
    assert probabilities == pytest.approx(
        {"a": 20 / 41, "b": 40 / 41, "today_tab": 1}, abs=1e-12
    )


@pytest.mark.parametrize("block_moves", [10_000, 400])
def test_large_chain_with_slowly_converging_cycle_matches_dense_solution(
    land, block_moves
):
    rng = random.Random(4)
    ring = [f"ring{n}" for n in range(400)]
    hubs = [f"hub{n}" for n in range(12)]
    journeys = [ring * 20 + ["hub0", "today_tab"], ring * 20, ["lost", "lost too"] * 50]
    for n in range(300):
        journeys.append(
            [
                *rng.choices(hubs, k=3),
                f"rare{n}",
                *rng.choices(hubs, k=2),
                *["today_tab"][: n % 2],
            ]
        )

    result_df = activation_probability(
        load_journey_events(land, journeys), block_moves=block_moves
    )
    probabilities = dict(rows(result_df, "event_name", "probability"))
    assert probabilities == pytest.approx(solve_dense_reference(journeys), abs=1e-10)
    assert (probabilities["lost"], probabilities["today_tab"]) == (0, 1)


def solve_dense_reference(journeys):
    names = sorted({name for journey in journeys for name in journey})
    state_index = {name: i for i, name in enumerate([*names, None])}
    transition_counts = np.zeros((len(names), len(state_index)))
    for journey in journeys:
        for name, next_name in zip(journey, [*journey[1:], None]):
            transition_counts[state_index[name], state_index[next_name]] += 1
    transition_matrix = transition_counts[:, :-1] / transition_counts.sum(
        axis=1, keepdims=True
    )
    return dict(
        zip(
            names,
            np.linalg.solve(
                np.eye(len(names)) - transition_matrix, np.array(names) == "today_tab"
            ),
        )
    )


@pytest.mark.parametrize(
    ("n_names", "lengths", "block_moves"),
    [(3_000, [20], 100_000), (12, [1, 1, 2], 100)],
)
def test_random_chain_is_solved_without_adding_transitions(
    land, monkeypatch, n_names, lengths, block_moves
):
    def solver_spy(transitions, n_blocks, original_solver=activation._swept):
        solver_stats.extend([transitions.count(), n_blocks])
        return original_solver(transitions, n_blocks)

    rng = random.Random(9)
    names = [f"name{i}" for i in range(n_names)]
    solver_stats = []
    journeys = [
        rng.choices(names, k=rng.choice(lengths)) + ["today_tab"][: user % 2]
        for user in range(1_500)
    ]
    monkeypatch.setattr(activation, "_swept", solver_spy)
    probabilities = rows(
        activation_probability(
            load_journey_events(land, journeys), block_moves=block_moves
        ),
        "event_name",
        "probability",
    )
    assert dict(probabilities) == pytest.approx(
        solve_dense_reference(journeys), abs=1e-10
    )
    observed_transitions = {
        pair for journey in journeys for pair in zip(journey, [*journey[1:], None])
    }
    assert solver_stats[0] <= len(observed_transitions) and solver_stats[1] == (
        1 if n_names == 3_000 else 2
    )


def test_segments_converge_and_outperform_top_feature_baseline(land, warehouse):
    rng = random.Random(8)
    counts = defaultdict(Counter)
    for user in range(400):
        weights = rng.choice(
            [(5, 4, 1, 0, 0), (0, 1, 5, 5, 1), (1, 1, 1, 1, 1), (0, 0, 0, 1, 9)]
        )
        counts[f"u{user:03}"].update(
            rng.choices(segments.FEATURES, weights, k=rng.randint(1, 12))
        )
    events = [
        make_event(user, name) for user in counts for name in counts[user].elements()
    ]
    landing = land(
        app_events=[
            *events,
            make_event(None, "progress"),
            make_event("other", "Progress"),
        ]
    )

    user_ids, totals, assignments, distances = zip(
        *rows(segment_users(landing, warehouse, Run()))
    )
    assert (user_ids, totals) == (
        tuple(counts),
        tuple(usage.total() for usage in counts.values()),
    )
    shares = pd.DataFrame(
        [
            [usage[f] / usage.total() for f in segments.FEATURES]
            for usage in counts.values()
        ]
    )

    def squared_centroid_distances(labels):
        return ((shares - shares.groupby(np.array(labels)).transform("mean")) ** 2).sum(
            axis=1
        )

    assert distances == pytest.approx(list(squared_centroid_distances(assignments)))
    assert sum(distances) <= squared_centroid_distances(shares.idxmax(axis=1)).sum()
    centroids = np.array(
        [
            row[1:]
            for row in rows(warehouse[segments.SEGMENT_MEANS].read().drop("created_at"))
        ]
    )
    assert centroids == pytest.approx(
        shares.groupby(np.array(assignments)).mean().to_numpy()
    )
    min_distances = (
        ((shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert np.mean(min_distances < np.array(distances) - 1e-12) <= 0.01
    assert (
        shares.assign(found=assignments)
        .groupby(list(shares.columns))["found"]
        .nunique()
        .max()
        == 1
    )


def roc_auc(scores, labels):
    ranks = scores.rank()[labels]
    n_positives = labels.sum()
    return (ranks.sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )


def test_churn_model_outperforms_idle_days_baseline_without_data_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    cutoff = day("03-31")
    predictions = rows(users.churn_prediction(spark, data_dir))
    expected = connect_duckdb(data_dir).sql("""
        SELECT user_pseudo_id, DATE '2025-03-31' - max(day) FILTER (day <= '2025-03-31') AS idle,
            count(*) FILTER (day BETWEEN '2025-04-01' AND '2025-04-30') = 0
        FROM (SELECT *, make_timestamp(event_timestamp)::DATE AS day FROM app_events)
        WHERE user_pseudo_id IS NOT NULL GROUP BY 1 HAVING idle < 30 ORDER BY 1
    """)
    assert [row[:3] for row in predictions] == expected.fetchall()

    scores_pdf = pd.DataFrame(
        predictions, columns=["user", "idle", "churned", "chance"]
    )
    assert (
        roc_auc(scores_pdf.chance, scores_pdf.churned)
        > roc_auc(scores_pdf.idle, scores_pdf.churned) + 0.05
    )
    assert (
        (scores_pdf.chance - scores_pdf.churned) ** 2
    ).mean() < scores_pdf.churned.var(ddof=0) / 2

    history_df = (
        Landing(spark, data_dir)
        .read("app_events")
        .where(f"event_timestamp < {to_epoch_micros(utc_timestamp('04-01'))}")
    )
    churn.train_churn_model(history_df.repartition(3), cutoff, str(tmp_path / "model"))
    history_only_predictions = rows(
        churn.score_churn(history_df, cutoff, str(tmp_path / "model"))
    )
    assert [row[3] for row in history_only_predictions] == list(scores_pdf.chance)


def test_churn_features_use_full_history(land):
    cutoff = utc_timestamp("03-31")
    events = [make_event("old", "today_tab", cutoff - timedelta(days=400))]
    events += [
        make_event("old", at=cutoff - timedelta(days=days_ago))
        for days_ago in (2, 66, 66, 130, -31)
    ]
    features_df = churn.build_user_features(
        land(app_events=events).read("app_events"), cutoff.date()
    )
    assert rows(
        features_df, "days_idle", "days_known", "days_active", "milestone", "churned"
    ) == [(2, 400, 4, 5, True)]


def test_churn_prediction_returns_default_score_without_training_data(spark, land):
    landing = land(
        app_events=[
            make_event("new", at=utc_timestamp("03-31") - timedelta(days=29)),
            make_event(None),
        ]
    )
    assert rows(users.churn_prediction(spark, landing.root)) == [("new", 29, True, 0.5)]


def test_download_response_matches_ridge_regression(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    channels = ["apple", "google", "meta", "reddit"]
    downloads = (
        connect_duckdb(data_dir)
        .sql(store_sql.STORE_DAILY_LOAD)
        .df()
        .set_index("date")
        .downloads
    )
    spend = (
        connect_duckdb(data_dir)
        .sql(ads_sql.DAILY_METRICS)
        .df()
        .pivot(index="date", columns="channel", values="spend")
    )
    design_matrix = (
        spend.reindex(downloads.index)[channels].fillna(0).assign(baseline=1.0)
    )
    weights = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(4, 5)]), np.r_[downloads, np.zeros(4)]
    )[0]

    fitted = {
        term: values
        for term, *values in rows(overview.download_response_model(spark, data_dir))
    }
    for term, weight in zip(design_matrix.columns, weights):
        assert fitted[term] == pytest.approx(
            [weight, weight * design_matrix[term].sum()], rel=1e-9
        )


@pytest.mark.parametrize(
    "query",
    [
        users.activation_probability,
        users.behavior_segments,
        overview.download_response_model,
    ],
)
def test_empty_input_returns_no_rows(spark, land, query):
    assert rows(query(spark, land(**dict.fromkeys(SCHEMAS, [])).root)) == []
