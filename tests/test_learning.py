"""Tests for ML models: quality on held-out data, data leakage, and empty training sets."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    collect_dicts,
    samples,
    make_solo_games,
    sql,
    run_named_query,
    collect_tuples,
)
from ticscope.learning import forecasts, items, players, sessions
from ticscope.learning.fitting import load_model
from ticscope.operators.clustering import kmeans_by_group
from ticscope.sources.tables import open_model
from ticscope.statements import load_statement

CUTOFF = datetime.fromisoformat(forecasts.FIRST_PREDICTED_DAY)

VOLUNTEERS_WITH_SAMPLES_SQL = """
    SELECT id,
           if(user_level_of_exp IN ('beginner', 'intermediate', 'advanced', 'expert'), user_level_of_exp, NULL),
           (SELECT avg(score) FROM ux_answers JOIN ux_responses USING (answer_id) JOIN ux_items USING (item_id)
            WHERE user_id = id AND instrument_name = 'NEEDS9' AND subscale = 'Mastery' AND score BETWEEN 1 AND 5)
    FROM volunteers
    WHERE consent_given
      AND id IN (SELECT user_id FROM players JOIN participants USING (player_id) JOIN telemetry USING (participant_id))
"""


def rmse(errors):
    return float(np.sqrt(np.nanmean(np.square(errors))))


def reference_kmeans_cost(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 4, replace=False)
    ]
    for _ in range(100):
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return np.square(points[:, None] - centroids).sum(axis=2).min(axis=1).sum()


def test_play_style_cost_is_near_reference_kmeans_and_saved_model_reproduces_clusters(
    spark, small_study, warehouse
):
    result = players.run_play_style_clusters(spark, small_study, warehouse.root)
    features_sql = f"""
        SELECT player_id, sum(step) / sum(elapsed), avg((step = 0)::INT), avg((salud < previous_health IS TRUE)::INT)
        FROM ({load_statement("sample_steps")}) JOIN participants USING (participant_id)
        WHERE elapsed BETWEEN 1 AND 35 AND step <= 30 * elapsed GROUP BY 1 HAVING count(*) >= 20
    """
    assert_rows_equal(
        result.drop("style"), collect_tuples(sql(small_study, features_sql))
    )
    pdf = result.toPandas()
    points = pdf[players.STYLE_FEATURES].pipe(
        lambda raw: (raw - raw.mean()) / raw.std()
    )
    sq_dists = np.square(
        points.to_numpy()[:, None] - points.groupby(pdf["style"]).mean().to_numpy()
    ).sum(axis=2)
    assert np.mean(sq_dists.argmin(axis=1) == pdf["style"]) >= 0.98
    assert sq_dists.min(axis=1).sum() <= 1.1 * np.median(
        [reference_kmeans_cost(points.to_numpy(), seed) for seed in range(9)]
    )
    rescored = load_model(warehouse.snapshot(), "play_styles").transform(
        result.drop("style")
    )
    assert_rows_equal(rescored.select(result.columns), collect_tuples(result))


def test_experience_classifier_beats_majority_class_baseline(
    spark, large_study, warehouse
):
    result = players.run_experience_classifier(spark, large_study, warehouse.root)
    assert_rows_equal(
        result.drop("predicted"),
        [
            row[:2]
            for row in collect_tuples(sql(large_study, VOLUNTEERS_WITH_SAMPLES_SQL))
        ],
    )
    labelled = result.toPandas().dropna(subset="reported")
    accuracy = (labelled["predicted"] == labelled["reported"]).mean()
    baseline = labelled["reported"].value_counts(normalize=True).max()
    assert accuracy >= baseline + 0.25
    assert_rows_equal(
        warehouse.read("experience_levels_quality"),
        [(len(labelled), float(accuracy), float(baseline))],
    )


def test_ux_score_regression_beats_mean_baseline(spark, large_study, warehouse):
    result = players.run_ux_score_regression(spark, large_study, warehouse.root)
    assert_rows_equal(
        result.drop("predicted"),
        [
            row[::2]
            for row in collect_tuples(sql(large_study, VOLUNTEERS_WITH_SAMPLES_SQL))
        ],
    )
    pdf = result.toPandas()
    assert pdf["predicted"].between(1, 5).all()
    assert rmse(pdf["predicted"] - pdf["actual"]) <= 0.87 * pdf["actual"].std()
    assert "felt_skill" in warehouse.snapshot().artifacts


def test_volunteer_scores_do_not_leak_into_own_prediction(spark, awkward):
    model = open_model(spark, awkward)
    before = {
        row["user_id"]: row
        for row in collect_dicts(players.felt_skill(model).predictions)
    }
    user = min(user_id for user_id, row in before.items() if (row["actual"] or 5) < 4)
    answer_ids = [
        answer_id
        for (answer_id,) in collect_tuples(
            model.ux_answers.where(F.col("user_id") == user).select("answer_id")
        )
    ]
    modified_df = model.ux_responses.withColumn(
        "score",
        F.when(F.col("answer_id").isin(answer_ids), 5).otherwise(F.col("score")),
    )
    after = {
        row["user_id"]: row
        for row in collect_dicts(
            players.felt_skill(model.replace(ux_responses=modified_df)).predictions
        )
    }
    changed_users = {
        user_id
        for user_id in before
        if after[user_id]["predicted"] != pytest.approx(before[user_id]["predicted"])
    }
    assert after[user]["actual"] == 5 and changed_users and user not in changed_users


def test_abandonment_model_generalizes_to_games_after_cutoff(
    spark, large_study, awkward, warehouse
):
    pdf = forecasts.run_abandonment_prediction(
        spark, large_study, warehouse.root
    ).toPandas()
    holdout_sql = f"SELECT DISTINCT game_id FROM ({load_statement('mapped_steps')}) WHERE start_timestamp >= '{CUTOFF}'"
    assert sorted(pdf["game_id"]) == sorted(
        game_id for (game_id,) in collect_tuples(sql(large_study, holdout_sql))
    )
    abandoned, finished = (
        pdf["risk"][pdf["abandoned"] == outcome].to_numpy() for outcome in (True, False)
    )
    auc = np.mean(abandoned[:, None] > finished)
    assert auc >= 0.65 and pdf["risk"].between(0, 1).all()
    assert collect_dicts(warehouse.read("abandonment_risk_quality"))[0][
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)
    saved_model = load_model(warehouse.snapshot(), "abandonment_risk")
    predictions = saved_model.transform(
        forecasts.compute_opening_features(open_model(spark, awkward))
    )
    assert all(
        0 <= probability[1] <= 1
        for (probability,) in predictions.select("probability").collect()
    )


def test_opening_window_ends_ten_seconds_after_first_sample_of_game(model_of):
    model = model_of(
        telemetry=samples(
            a=[(100, 0, 0), (450, 0, 0), (451, 0, 0)], late=[(440, 0, 0), (460, 0, 0)]
        ),
        participants=[("a", "g", "p"), ("late", "g", "q")],
        games=[("g", "m")],
    )
    assert_rows_equal(
        forecasts.compute_opening_features(model).select("game_id", "samples"),
        [("g", 3)],
    )


def test_next_cell_prediction_beats_most_frequent_transition_baseline(
    spark, small_study
):
    moves = [
        row
        for row in run_named_query(small_study, "cell_visits")
        if row["place"] > 1 and row["start_timestamp"]
    ]
    holdout = [row for row in moves if row["start_timestamp"] >= CUTOFF]
    transitions = defaultdict(Counter)
    for row in moves:
        transitions[row["map_id"], row["from_x"], row["from_y"]][
            row["cell_x"], row["cell_y"]
        ] += (row["start_timestamp"] < CUTOFF)
    baseline = {
        src: min(+counts, key=lambda cell: (-counts[cell], cell), default=None)
        for src, counts in transitions.items()
    }
    baseline_hits = sum(
        baseline[row["map_id"], row["from_x"], row["from_y"]]
        == (row["cell_x"], row["cell_y"])
        for row in holdout
    )

    result = collect_tuples(forecasts.run_next_cell_prediction(spark, small_study))
    columns = ("tel_id", "from_x", "from_y", "cell_x", "cell_y")
    assert sorted(row[:5] for row in result) == sorted(
        tuple(row[name] for name in columns) for row in holdout
    )
    assert all(None not in row for row in result)
    assert sum(row[3:5] == row[5:] for row in result) >= 1.5 * baseline_hits


def test_next_cell_prediction_has_no_target_leakage(spark, folder_of):
    history = [(1, 100, 100), (2, 110, 101)]
    telemetry = samples(
        onward=[*history, (3, 300, 100)], teleported=[*history, (3, -900, 900)]
    )
    folder = folder_of(
        telemetry=telemetry,
        **make_solo_games({"onward": "m", "teleported": "m"}, start_timestamp=CUTOFF),
    )
    assert_rows_equal(
        forecasts.run_next_cell_prediction(spark, folder).select(
            "predicted_x", "predicted_y"
        ),
        [(1, 0)] * 2,
    )


def test_predictions_fall_back_to_defaults_without_training_data(model_of):
    model = model_of(
        telemetry=samples(a=[(1, 0, 0)]),
        players=[("a", "u", "ana")],
        volunteers=[{"id": "u", "user_level_of_exp": "expert", "consent_given": True}],
        ux_items=[
            {"item_id": item, "instrument_name": "NEEDS9", "subscale": "Mastery"}
            for item in "xy"
        ],
        ux_answers=[("sheet", "u", "i")],
        ux_responses=[("r", "sheet", "x", 5)],
        **make_solo_games({"a": "m"}, state="abandoned", start_timestamp=CUTOFF),
    )
    assert_rows_equal(
        players.experience_levels(model).predictions, [("u", "expert", "beginner")]
    )
    assert_rows_equal(players.felt_skill(model).predictions, [("u", 5.0, 3.0)])
    assert_rows_equal(players.play_styles(model).predictions, [])
    assert_rows_equal(forecasts.abandonment_risk(model).predictions, [("a", True, 0.5)])
    assert_rows_equal(
        items.impute_scores(model), [("sheet", "x", 5, 3.0), ("sheet", "y", None, 3.0)]
    )
    assert_rows_equal(items.compute_item_pca(model), [])


def test_models_fit_with_constant_features_and_labels(model_of):
    names = [f"p{i}" for i in range(9)]
    model = model_of(
        telemetry=samples(**dict.fromkeys(names, [(tic, tic, 0) for tic in range(25)])),
        players=[(name, name, name) for name in names],
        volunteers=[
            {"id": name, "user_level_of_exp": "advanced", "consent_given": True}
            for name in names
        ],
        ux_items=[{"item_id": "x", "instrument_name": "NEEDS9", "subscale": "Mastery"}],
        ux_answers=[(name, name, "i") for name in names],
        ux_responses=[(name, name, "x", 4) for name in names],
        **make_solo_games(dict.fromkeys(names, "m")),
    )
    assert_rows_equal(
        players.experience_levels(model).predictions,
        [(name, "advanced", "advanced") for name in names],
    )
    assert_rows_equal(
        players.felt_skill(model).predictions, [(name, 4.0, 4.0) for name in names]
    )
    assert_rows_equal(
        players.play_styles(model).predictions,
        [(name, 1.0, 0.0, 0.0, 0) for name in names],
    )


def test_score_imputation_beats_item_mean_baseline_without_target_leakage(
    spark, large_study
):
    model = open_model(spark, large_study)
    pdf = (
        items.run_ux_score_imputation(spark, large_study)
        .toPandas()
        .set_index(["answer_id", "item_id"])
        .sort_index()
    )
    observed = pd.DataFrame(run_named_query(large_study, "keyed_responses")).query(
        "instrument_name == 'NEEDS9'"
    )
    assert (
        pdf["score"].dropna().to_dict()
        == observed.set_index(["answer_id", "item_id"])["score"].to_dict()
    )
    assert (
        len(pdf) == 9 * observed["answer_id"].nunique()
        and pdf["predicted"].between(1, 5).all()
    )
    baseline_errors = pdf["score"] - pdf.groupby("item_id")["score"].transform("mean")
    assert rmse(pdf["score"] - pdf["predicted"]) <= 0.75 * rmse(baseline_errors)

    answer_id, item_id = pdf.query("score == 1").index[0]
    is_target = (F.col("answer_id") == answer_id) & (F.col("item_id") == item_id)
    modified_df = model.ux_responses.withColumn(
        "score", F.when(is_target, 5).otherwise(F.col("score"))
    )
    reimputed_df = items.impute_scores(model.replace(ux_responses=modified_df)).where(
        is_target
    )
    assert_rows_equal(
        reimputed_df,
        [(answer_id, item_id, 5, float(pdf["predicted"][answer_id, item_id]))],
    )


@pytest.mark.parametrize("study", ["awkward", "small_study"])
def test_item_pca_matches_svd_of_correlation_matrix(spark, request, study):
    folder = request.getfixturevalue(study)
    responses = pd.DataFrame(run_named_query(folder, "keyed_responses")).query(
        "instrument_name == 'NEEDS9'"
    )
    correlation = (
        responses.pivot(index="answer_id", columns="item_id", values="keyed")
        .dropna()
        .corr()
    )
    eigenvectors, eigenvalues, _ = np.linalg.svd(correlation)
    expected = [
        (
            i + 1,
            item,
            float(eigenvalues[i]),
            float(weight * np.sign(vector[np.abs(vector).argmax()])),
        )
        for i, vector in enumerate(eigenvectors.T[:3])
        for item, weight in zip(correlation.columns, vector)
    ]
    assert_rows_equal(items.run_ux_item_components(spark, folder), expected)


def test_anomaly_detection_flags_only_injected_cheats_and_logging_faults(model_of):
    rng = random.Random(4)

    def make_path(speed, jump=0):
        return [
            (tic, speed * tic + jump * (tic // 35), 0, 100) for tic in range(0, 700, 7)
        ]

    normal = {f"normal{i}": make_path(rng.uniform(4, 7)) for i in range(40)}
    anomalous = {
        "speeder": make_path(25),
        "teleporter": make_path(5, jump=2000),
        "statue": make_path(0),
        "stutterer": make_path(5) * 2,
    }
    maps = {
        **dict.fromkeys([*normal, *anomalous], "busy"),
        "speeder": "rare",
        "normal0": "rare",
    }
    model = model_of(telemetry=samples(**normal, **anomalous), **make_solo_games(maps))
    scores = collect_dicts(sessions.score_movement_anomalies(model))
    assert len(scores) == 44
    assert {
        row["participant_id"]: row["main_feature"] for row in scores if row["anomalous"]
    } == {
        "speeder": "moving_speed",
        "teleporter": "jump_share",
        "statue": "idle_share",
        "stutterer": "repeat_share",
    }


def test_routes_are_clustered_by_shape_and_direction_but_not_speed(model_of):
    rng = random.Random(6)
    routes = {
        "east": lambda dist: (dist, 0),
        "west": lambda dist: (3500 - dist, 0),
        "north": lambda dist: (0, dist),
    }
    paths = {}
    for (name, route), num_sessions in zip(routes.items(), (9, 6, 3)):
        for i in range(num_sessions):
            speed, x_offset = rng.choice([20, 50, 125]), 250 * (i == 0)
            paths[f"{name}{i}"] = [
                (dist // speed, route(dist)[0] + x_offset, route(dist)[1])
                for dist in range(0, 3501, speed)
            ]
    model = model_of(
        telemetry=samples(**paths, still=[(1, 0, 0)]),
        **make_solo_games({**dict.fromkeys(paths, "m"), "still": "other"}),
    )
    result = sessions.cluster_routes(model, archetypes=3).selectExpr(
        "regexp_replace(participant_id, '[0-9]', '')",
        "archetype",
        "members",
        "typical_participant_id",
        "left(typical_route, 11)",
    )
    assert_rows_equal(
        result.distinct(),
        [
            ("east", 1, 9, "east1", "(0,0)>(2,0)"),
            ("west", 2, 6, "west1", "(14,0)>(12,"),
            ("north", 3, 3, "north1", "(0,0)>(0,2)"),
            ("still", 1, 1, "still", "(0,0)>(0,0)"),
        ],
    )


def test_per_map_baseline_weight_increases_smoothly_with_session_count(model_of):
    def make_path(speed):
        return [(tic, speed * tic, 0, 100) for tic in range(0, 700, 7)]

    sizes = {"slow": 120, "m10": 10, "m39": 39, "m40": 40}
    speeds = {
        f"{name}_{n}": 5 if name == "slow" or n == 0 else 15
        for name, size in sizes.items()
        for n in range(size)
    }
    telemetry = samples(**{name: make_path(speed) for name, speed in speeds.items()})
    model = model_of(
        telemetry=telemetry,
        **make_solo_games({name: name.split("_")[0] for name in speeds}),
    )
    scores = {
        row["participant_id"]: row
        for row in collect_dicts(sessions.score_movement_anomalies(model))
    }
    m10, m39, m40 = (scores[f"{name}_0"] for name in ("m10", "m39", "m40"))
    assert (m10["map_weight"], m40["map_weight"]) == pytest.approx((1 / 3, 2 / 3))
    assert (
        1
        < m10["anomaly_score"]
        < m39["anomaly_score"]
        < m40["anomaly_score"]
        < 1.02 * m39["anomaly_score"]
    )


def test_single_cell_detour_changes_vector_of_long_route(model_of):
    straight = [(tic, 250 * tic, 0) for tic in range(80)]
    detour = [(tic, x, 2500 * (tic == 15)) for tic, x, _ in straight]
    vectors = dict(
        collect_tuples(
            sessions.vectorize_routes(
                model_of(telemetry=samples(a=straight, b=detour)).telemetry, 8
            )
        )
    )
    assert vectors["a"] == [
        value for segment in range(8) for value in (10 * segment + 4.5, 0)
    ]
    assert np.subtract(vectors["b"], vectors["a"]).tolist() == [0, 0, 0, 1, *[0] * 12]


def test_kmeans_converges_independently_for_each_group(spark):
    vectors = np.random.default_rng(0).random((60, 2))
    rows = [("small", key, vector.tolist()) for key, vector in enumerate(vectors)]
    rows += [("vast", key, [1e6 * (key % 3), 1e3 * key]) for key in range(9)]
    points = spark.createDataFrame(
        rows, "name string, key int, vector array<double>"
    ).coalesce(1)
    combined_labels, isolated_labels = (
        kmeans_by_group(df, "name", "key", 2, 3)
        .where("name = 'small'")
        .sort("key")
        .toArrow()["cluster"]
        .to_numpy()
        for df in (points, points.where("name = 'small'"))
    )
    centroids = np.array(
        [vectors[combined_labels == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert np.array_equal(combined_labels, isolated_labels)
    assert np.array_equal(
        combined_labels,
        np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1),
    )


def test_item_pca_handles_hundreds_of_items(model_of):
    rng = random.Random(1)
    questions = [
        {
            "item_id": f"i{n}",
            "instrument_name": "LONG",
            "scale_min": 1,
            "scale_max": 5,
            "item_text": "text",
        }
        for n in range(301)
    ]
    responses = [
        (f"r{s}-{n}", f"s{s}", f"i{n}", rng.randint(1, 5))
        for s in range(14)
        for n in range(301)
    ]
    assert (
        items.compute_item_pca(
            model_of(ux_items=questions, ux_responses=responses), "LONG"
        ).count()
        == 3 * 301
    )
