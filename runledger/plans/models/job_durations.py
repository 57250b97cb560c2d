"""Regression model for predicting job durations."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.times import timestamp_literal, seconds_between
from runledger.plans.clusters.specs import spec_field_or_default
from runledger.plans.models.linear import (
    script_words,
    train_and_reload,
    make_feature,
    traits,
)
from runledger.plans.period import FIRST_SCORED_DAY
from runledger.plans.runs.attempts import ATTEMPT_ORDER, TASK_KEY
from runledger.plans.task_names import WATCH_TASK
from runledger.sources.tables import read_table
from runledger.workspace import new_folder, overwrite_table

# Prior range for job duration, in seconds. With no training data, predictions fall within it.
_PRIOR_SECONDS = (300, 3000)


def build_duration_examples(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return features (`traits`) and `actual_seconds` for jobs whose watch task succeeded on its first attempt."""
    watch_attempts = attempts.filter(F.col("task_id").startswith(WATCH_TASK))
    first_attempts = watch_attempts.groupBy(*TASK_KEY).agg(
        F.min(F.struct(*ATTEMPT_ORDER, "ended_at", "state")).alias("first")
    )
    seconds = seconds_between("first.started_at", "first.ended_at").cast("double")
    succeeded = first_attempts.filter(
        (F.col("first.state") == "success") & (seconds > 0)
    )
    durations = succeeded.select(*TASK_KEY, seconds.alias("actual_seconds"))

    job_features = F.concat(
        make_feature("workflow", "workflow_id"),
        make_feature("script", "job.local_file"),
        make_feature("machines", spec_field_or_default("instance_count")),
        make_feature("worker", spec_field_or_default("worker_type")),
        traits("word", script_words(F.col("job.local_file"))),
        traits("option", F.filter("job.args", lambda arg: ~arg.rlike(r"\A[0-9]*\z"))),
    )
    jobs = runs.select("*", F.posexplode("jobs").alias("job_pos", "job")).select(
        "run_id",
        "started_at",
        "job_pos",
        F.concat_ws("_", F.lit(WATCH_TASK), "job_pos").alias("task_id"),
        job_features.alias("traits"),
    )
    return jobs.join(durations, list(TASK_KEY))


def job_duration_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train on jobs before the date `first` and return predicted and actual durations for the remaining jobs.

    The model predicts log duration, so feature effects are multiplicative. Writes `model`, `predictions` and
    `quality`, which holds the mean absolute log ratio of predicted to actual duration.
    """
    output_dir = output_dir or new_folder(spark, "job-durations")
    jobs = build_duration_examples(
        read_table(spark, data_dir, "workflow_runs"),
        read_table(spark, data_dir, "task_attempts"),
    )
    is_train = F.col("started_at") < timestamp_literal(first)
    train_df = jobs.filter(is_train).withColumn("label", F.log("actual_seconds"))
    priors = [math.log(seconds) for seconds in _PRIOR_SECONDS]
    model = train_and_reload(
        train_df, LinearRegression(), priors, shrinkage=1.0, path=f"{output_dir}/model"
    )

    # Floating-point sums across partitions vary slightly between runs; round to keep predictions reproducible.
    predicted = F.exp(F.round("prediction", 5)).alias("predicted_seconds")
    scored = model.transform(jobs.filter(~is_train)).select(
        "run_id", "job_pos", "actual_seconds", predicted
    )
    predictions = overwrite_table(scored, f"{output_dir}/predictions")
    error = F.avg(F.abs(F.log(F.col("predicted_seconds") / F.col("actual_seconds"))))
    overwrite_table(
        predictions.agg(F.count("*").alias("jobs"), error.alias("mean_log_error")),
        f"{output_dir}/quality",
    )
    return predictions
