"""Classification of tenants by customer type, using product data only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import skew_join
from starloom.reports.common import aggregate_fact_totals
from starloom.sources.dataset import Dataset
from starloom.sources.scratch import materialize

# Each feature is a low-cardinality string; missing values form their own category.
_FEATURE_EXPRS = {
    "plan_trait": "coalesce('=' || plan, '')",
    "region_trait": "coalesce('=' || region, '')",
    "vintage": "coalesce(string(year(created_at)), '')",
    "volume": "string(floor(log2(usage_events + 1)))",
}

# Pseudo-count, in tenants, that smooths each label's feature likelihoods towards the overall distribution.
SMOOTHING = 10


def _score_candidate_labels(
    candidates: DataFrame, groups: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Score each ``candidate`` label against its row's features, leaving out ``own`` of its ``size`` members."""
    labelled = groups.withColumnRenamed("label", "candidate")
    total_members = groups.agg(F.sum("members")).scalar()
    scored = candidates.filter("size > own").withColumn(
        "evidence", F.expr("ln(size - own)")
    )
    for feature_col in feature_cols:
        joint_counts = labelled.groupBy(feature_col, "candidate").agg(
            F.sum("members").alias("together")
        )
        marginals = groups.groupBy(feature_col).agg(F.sum("members").alias("usual"))
        marginals = marginals.withColumn("usual", F.col("usual") / total_members)
        likelihood = f"(coalesce(together, 0) - own + {SMOOTHING} * usual) / (size - own + {SMOOTHING})"
        scored = (
            scored.join(joint_counts, [feature_col, "candidate"], "left")
            .join(marginals, feature_col)
            .withColumn("evidence", F.expr(f"evidence + ln({likelihood})"))
            .drop("together", "usual")
        )
    return scored


def predict_naive_bayes_leave_one_out(
    groups: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Predict a label for each group of ``members`` with the same features and ``label`` (empty if unlabelled).

    Naive Bayes depends only on counts, so subtracting one from the counts of a member's own label gives exactly the
    model trained without that member's label. Every prediction is therefore out of sample, with no refitting.
    Every label is a class. Scores for labels other than a group's own depend only on its features, so its own label
    is compared with just the top two for those features. The cost is linear rather than quadratic in the label count.
    """
    labelled = groups.filter("label <> ''").withColumn("candidate", F.col("label"))
    class_sizes = labelled.groupBy("candidate").agg(F.sum("members").alias("size"))
    own_label_scores = _score_candidate_labels(
        skew_join(labelled, class_sizes, "candidate").withColumn("own", F.lit(1)),
        groups,
        feature_cols,
    )
    candidates = (
        groups.select(*feature_cols)
        .distinct()
        .crossJoin(class_sizes)
        .withColumn("own", F.lit(0))
    )
    rank = F.row_number().over(
        Window.partitionBy(*feature_cols).orderBy(F.desc("evidence"), "candidate")
    )
    top_candidates = (
        _score_candidate_labels(candidates, groups, feature_cols)
        .withColumn("place", rank)
        .filter("place <= 2")
    )
    other_label_scores = groups.join(top_candidates, list(feature_cols)).filter(
        "candidate <> label"
    )
    columns = [*feature_cols, "label", "candidate", "evidence"]
    scored = own_label_scores.select(*columns).union(
        other_label_scores.select(*columns)
    )
    return scored.groupBy(*feature_cols, "label").agg(
        F.expr("min(struct(-evidence, candidate)).candidate AS predicted")
    )


def infer_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every tenant's customer type. Labelled tenants give an estimate of the accuracy on unlabelled ones."""
    dataset = Dataset(spark, data_dir)
    tenants = (
        dataset["dim_tenant"]
        .join(
            aggregate_fact_totals(dataset["fact_usage"], "tenant_sk"),
            "tenant_sk",
            "left",
        )
        .fillna(0, ["usage_events"])
        .withColumns({name: F.expr(expr) for name, expr in _FEATURE_EXPRS.items()})
        .selectExpr(
            "tenant_id",
            "customer_type",
            "usage_events",
            *_FEATURE_EXPRS,
            "coalesce(customer_type, '') AS label",
        )
    )
    tenants = materialize(tenants)
    groups = materialize(
        tenants.groupBy(*_FEATURE_EXPRS, "label").agg(F.count("*").alias("members"))
    )
    predictions = skew_join(
        tenants,
        predict_naive_bayes_leave_one_out(groups, list(_FEATURE_EXPRS)),
        [*_FEATURE_EXPRS, "label"],
    )
    return predictions.selectExpr(
        "tenant_id", "customer_type", "usage_events", "predicted AS predicted_type"
    )
