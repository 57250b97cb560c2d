"""Classification model for predicting run failures from cluster requests."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.templates import requirement_texts
from runledger.functions.times import timestamp_literal
from runledger.plans.clusters.specs import filter_cluster_runs, spec_field_or_default
from runledger.plans.models.linear import (
    script_words,
    train_and_reload,
    make_feature,
    traits,
)
from runledger.plans.period import FIRST_SCORED_DAY
from runledger.plans.task_names import WATCH_TASK
from runledger.sources.tables import read_table
from runledger.workspace import checkpointed, new_folder, overwrite_table


def request_features() -> Column:
    """Build a run's features, using only request fields known before it starts to avoid data leakage."""
    return F.concat(
        make_feature("workflow", "workflow_id"),
        make_feature("machines", spec_field_or_default("instance_count")),
        make_feature("single_machine", spec_field_or_default("instance_count") <= 1),
        make_feature("master", spec_field_or_default("master_type")),
        make_feature("worker", spec_field_or_default("worker_type")),
        make_feature(
            "own_bootstrap", F.col("cluster_spec.bootstrap_script").isNotNull()
        ),
        traits("job", F.transform("jobs", lambda _, position: position.cast("string"))),
        traits("yum", "cluster_spec.yum"),
        traits("package", "cluster_spec.unpinned"),
        traits("package", "cluster_spec.pinned.name"),
        traits("pin", requirement_texts("cluster_spec.pinned")),
        traits("word", F.flatten(F.transform("jobs.local_file", script_words))),
    )


def run_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train on runs before the date `first` and predict the probability of a job failure for each remaining run.

    Writes `model`, `scores` and `quality`, which evaluates the scores against the actual outcomes.
    """
    output_dir = output_dir or new_folder(spark, "run-failures")
    watch_attempts = read_table(spark, data_dir, "task_attempts").filter(
        F.col("task_id").startswith(WATCH_TASK)
    )
    outcomes = watch_attempts.groupBy("run_id").agg(
        F.bool_or(F.col("state").eqNullSafe("failed")).alias("failed")
    )
    requests = filter_cluster_runs(read_table(spark, data_dir, "workflow_runs"))
    run_features = requests.select(
        "run_id", "started_at", request_features().alias("traits")
    )
    runs = checkpointed(run_features.join(outcomes, "run_id"))

    is_train = F.col("started_at") < timestamp_literal(first)
    train_df = runs.filter(is_train).withColumn("label", F.col("failed").cast("double"))
    model = train_and_reload(
        train_df,
        LogisticRegression(),
        [0.0, 1.0],
        shrinkage=20.0,
        path=f"{output_dir}/model",
    )
    # Floating-point sums across partitions vary slightly between runs; round to keep scores reproducible.
    probability = F.round(vector_to_array("probability")[1], 6).alias(
        "failure_probability"
    )
    scored = model.transform(runs.filter(~is_train)).select(
        "run_id", "failed", probability
    )
    scores = overwrite_table(scored, f"{output_dir}/scores")
    overwrite_table(compute_auc(scores), f"{output_dir}/quality")
    return scores


def compute_auc(scores: DataFrame) -> DataFrame:
    """Return one row with run counts and `auc`, the area under the ROC curve (tied scores count as half)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="failure_probability", numBins=0
    )
    auc = (
        None
        if scores.isEmpty()
        else evaluator.evaluate(
            scores.withColumn("label", F.col("failed").cast("double"))
        )
    )
    return scores.agg(
        F.count("*").alias("runs"),
        F.count_if("failed").alias("failed_runs"),
        F.lit(auc).cast("double").alias("auc"),
    )
