"""Validate sketch estimates against exact results and models against held-out outcomes."""

import bisect
import datetime as dt
import shutil

import numpy as np
import pandas as pd
import pytest

from starloom.models import churn, forecast, recommendations
from starloom.models.customer_types import (
    SMOOTHING,
    infer_customer_type,
    predict_naive_bayes_leave_one_out,
)
from starloom.models.segments import segment_tenants
from starloom.reports.engagement import approx_active_users, approx_duration_percentiles
from starloom.reports.features import feature_flow_rank
from starloom.specifications import load_specifications
from tests.helpers import to_multiset, collect_multiset, run_sql, write_dataset

STATEMENTS = load_specifications()
MATCHED_FACTS = (
    "fact_usage JOIN dim_user USING (user_sk) JOIN dim_feature USING (feature_sk)"
)


def collect_as_pandas(df):
    return pd.DataFrame([row.asDict() for row in df.collect()])


def run_sql_as_pandas(data_dir, statement):
    columns, rows = run_sql(data_dir, statement)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, sample_dirs, awkward_dir):
    return sample_dirs.get(request.param, awkward_dir)


def test_user_estimates_are_within_five_percent(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in run_sql(data_dir, STATEMENTS["exact_active_users"])[1]
    }
    estimates = approx_active_users(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(exact)
    for row in estimates:
        event_count, user_count = exact[row[:3]]
        assert row.usage_events == event_count and abs(
            row.approx_users - user_count
        ) <= max(2, 0.05 * user_count)


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in run_sql(data_dir, STATEMENTS["exact_durations"])[1]
    }
    estimates = approx_duration_percentiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(exact)
    for row in estimates:
        durations = exact[row[:2]]
        assert (row.usage_events, row.max_sec) == (len(durations), durations[-1])
        for quantile, value in {
            0.5: row.p50_sec,
            0.9: row.p90_sec,
            0.99: row.p99_sec,
        }.items():
            assert value in durations
            assert bisect.bisect_left(durations, value) <= (quantile + 0.005) * len(
                durations
            )
            assert bisect.bisect_right(durations, value) >= (quantile - 0.005) * len(
                durations
            )


def test_flow_scores_are_stationary(spark, awkward_dir):
    scores = (
        collect_as_pandas(feature_flow_rank(spark, awkward_dir))
        .set_index("feature_id")
        .score
    )
    edges = run_sql_as_pandas(awkward_dir, STATEMENTS["feature_moves"])
    edge_probs = pd.crosstab(edges.source, edges.target, normalize="index").reindex(
        columns=scores.index, fill_value=0
    )
    transitions = 0.85 * edge_probs.reindex(
        scores.index, fill_value=1 / len(scores)
    ) + 0.15 / len(scores)
    assert scores.sum() == pytest.approx(1) and (
        scores @ transitions
    ).to_numpy() == pytest.approx(scores.to_numpy())


def test_churn_scores_rank_churned_users_above_retained_users(spark, sample_dirs):
    scored = collect_as_pandas(churn.predict_user_churn(spark, sample_dirs["sf0.1"]))
    _, expected = run_sql(
        sample_dirs["sf0.1"],
        f"""SELECT user_id, count(*) FILTER (age BETWEEN 1 AND 28) AS events, NOT bool_or(age BETWEEN -13 AND 0)
            FROM (SELECT *, DATE '{churn.DEFAULT_CUTOFF}' - event_day AS age FROM ({STATEMENTS["user_facts"]}))
            GROUP BY user_id HAVING events > 0""",
    )
    assert to_multiset(
        scored.drop(columns="score").itertuples(index=False)
    ) == to_multiset(expected)
    n_churned = scored.churned.sum()
    n_retained = (~scored.churned).sum()
    auc = (
        scored.score.rank()[scored.churned].sum() - n_churned * (n_churned + 1) / 2
    ) / (n_churned * n_retained)
    assert auc >= 0.72 and scored.score.between(0, 1).all()


def test_segments_have_low_within_cluster_variance(spark, sample_dirs):
    segments = (
        collect_as_pandas(segment_tenants(spark, sample_dirs["sf0.1"]))
        .set_index("tenant_id")
        .sort_index()
    )
    events = run_sql_as_pandas(
        sample_dirs["sf0.1"],
        "FROM fact_usage JOIN dim_tenant USING (tenant_sk) JOIN dim_feature USING (feature_sk)",
    )
    counts = pd.crosstab(events.tenant_id, events.category)
    assert (segments.usage_events == counts.sum(axis=1)).all()
    assert (segments.top_category == counts.idxmax(axis=1)).all()
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(segments.segment).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (distances.argmin(axis=1) == segments.segment).mean() >= 0.97
    )
    inertia = distances[np.arange(len(segments)), segments.segment].sum()
    assert inertia <= ((profiles - profiles.mean()) ** 2).to_numpy().sum() / 2


def test_recommendations_exclude_used_features_and_beat_popularity_baseline(
    spark, sample_dirs
):
    result = collect_as_pandas(
        recommendations.recommend_features(spark, sample_dirs["sf0.1"])
    )
    usage = run_sql_as_pandas(
        sample_dirs["sf0.1"],
        f"""SELECT user_id, feature_id, min(used_at) < '{recommendations.DEFAULT_CUTOFF}' AS early
            FROM {MATCHED_FACTS} GROUP BY ALL""",
    )
    catalogue = set(
        run_sql_as_pandas(sample_dirs["sf0.1"], "FROM dim_feature").feature_id
    )
    used, adopted = (
        usage[usage.early == early].groupby("user_id").feature_id.agg(set)
        for early in (True, False)
    )
    recs = result.groupby("user_id").feature_id.agg(set)
    assert (
        set(recs.index) <= set(used.index)
        and not result.duplicated(["user_id", "position"]).any()
    )
    for user, used_features in used.items():
        user_recs = recs.get(user, set())
        assert (
            len(user_recs) == min(3, len(catalogue - used_features))
            and user_recs <= catalogue - used_features
        )

    popular = usage[usage.early].feature_id.value_counts().index
    eval_users = adopted.index.intersection(used.index)
    hit_rate = np.mean([bool(recs[user] & adopted[user]) for user in eval_users])
    baseline = np.mean(
        [
            bool({*[f for f in popular if f not in used[user]][:3]} & adopted[user])
            for user in eval_users
        ]
    )
    assert hit_rate >= baseline + 0.1


def test_customer_type_predictions_beat_majority_class_baseline(spark, sample_dirs):
    tenants = collect_as_pandas(infer_customer_type(spark, sample_dirs["sf0.1"]))
    labelled = tenants[tenants.customer_type.fillna("") != ""]
    assert tenants.predicted_type.isin(labelled.customer_type).all()
    accuracy = (labelled.predicted_type == labelled.customer_type).mean()
    assert accuracy >= labelled.customer_type.value_counts(normalize=True).max() + 0.3


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [
        (["a", "b"], ["b", "a"]),
        (["a", None, ""], [None, "a", "a"]),
        ([None, ""], [None, None]),
    ],
)
def test_tenant_label_does_not_leak_into_its_own_prediction(
    spark, tmp_path, labels, predicted
):
    tenants = [
        dict(tenant_sk=n, tenant_id=str(n), customer_type=label)
        for n, label in enumerate(labels)
    ]
    rows = (
        infer_customer_type(spark, write_dataset(tmp_path, dim_tenant=tenants))
        .orderBy("tenant_id")
        .collect()
    )
    assert [row.predicted_type for row in rows] == predicted


def test_rare_customer_types_are_predicted_with_high_cardinality_labels(
    spark, tmp_path
):
    labels = [f"type{n:03}" for n in range(130) for _ in range(3 if n < 100 else 2)]
    tenants = [
        dict(
            tenant_sk=n,
            tenant_id=f"{n:03}",
            plan=label,
            region=label,
            customer_type=label,
        )
        for n, label in enumerate(labels)
    ]
    rows = (
        infer_customer_type(spark, write_dataset(tmp_path, dim_tenant=tenants))
        .orderBy("tenant_id")
        .collect()
    )
    assert [row.predicted_type for row in rows] == labels


def test_leave_one_out_predictions_match_refitting_per_sample(spark):
    rng = np.random.default_rng(0)
    feature_cols = ["plan", "region"]
    values = dict(
        plan=list("abcd"), region=list("uvwxyz"), label=["", *map(str, range(12))]
    )
    samples = pd.DataFrame(
        {name: rng.choice(choices, 80) for name, choices in values.items()}
    )
    expected = set()
    for index, sample in samples.iterrows():
        marginals = (samples[feature_cols] == sample[feature_cols]).mean()
        scores = {}
        for label, class_rows in (
            samples.drop(index).query("label != ''").groupby("label")
        ):
            counts = (class_rows[feature_cols] == sample[feature_cols]).sum()
            scores[label] = (
                len(class_rows)
                * (
                    (counts + SMOOTHING * marginals) / (len(class_rows) + SMOOTHING)
                ).prod()
            )
        expected.add((*sample, max(scores, key=scores.get)))
    grouped_df = spark.createDataFrame(
        samples.value_counts().reset_index(name="members")
    )
    assert collect_multiset(
        predict_naive_bayes_leave_one_out(grouped_df, feature_cols)
    ) == to_multiset(expected)


def test_forecast_is_close_to_actuals_for_held_out_week(spark, sample_dirs):
    result = collect_as_pandas(
        forecast.forecast_feature_usage(spark, sample_dirs["sf0.1"])
    )
    _, actual = run_sql(
        sample_dirs["sf0.1"],
        f"""SELECT feature_id, used_at::DATE AS d, count(*) FROM fact_usage JOIN dim_feature USING (feature_sk)
            WHERE d - DATE '{forecast.DEFAULT_CUTOFF}' BETWEEN 0 AND 6 GROUP BY ALL""",
    )
    assert to_multiset(
        result[result.actual_events > 0]
        .drop(columns="forecast_events")
        .itertuples(index=False)
    ) == to_multiset(actual)
    assert (result.groupby("feature_id").size() == 7).all() and (
        result.forecast_events >= 0
    ).all()
    assert (
        result.forecast_events - result.actual_events
    ).abs().sum() <= 0.2 * result.actual_events.sum()


def test_forecast_trend_is_robust_to_an_outlier_week():
    weeks = np.outer(1.1 ** np.arange(9), [9, 9, 9, 9, 9, 2, 1])
    weeks[6] /= 5
    assert forecast.forecast_next_week(weeks[:8].ravel()) == pytest.approx(weeks[8])


@pytest.mark.parametrize(
    ("model", "learned"),
    [
        (churn.predict_user_churn, ["user_id", "score"]),
        (recommendations.recommend_features, ["user_id", "position", "feature_id"]),
        (
            forecast.forecast_feature_usage,
            ["feature_id", "event_day", "forecast_events"],
        ),
    ],
)
def test_facts_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model, learned
):
    cutoff = dt.date(2026, 4, 6)
    pre_cutoff_dir = shutil.copytree(awkward_dir, tmp_path / "blind")
    run_sql(
        awkward_dir,
        f"COPY (FROM fact_usage WHERE used_at < '{cutoff}') TO '{pre_cutoff_dir}/fact_usage.parquet'",
    )
    predictions = collect_multiset(model(spark, awkward_dir, cutoff), *learned)
    assert (
        predictions
        and collect_multiset(model(spark, str(pre_cutoff_dir), cutoff), *learned)
        == predictions
    )
