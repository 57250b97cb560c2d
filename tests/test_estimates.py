"""Test sketches against exact results and models against held-out data."""

import math
import statistics
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from runledger.plans.loads.sql import EXACT_ACTIVE_ACCOUNTS
from runledger.plans.loads.summaries import (
    estimate_rolling_active_accounts,
    active_accounts_estimate,
    write_account_sketches,
)
from runledger.plans.logs.patterns import log_template_mining
from runledger.plans.models import sql as models
from runledger.plans.models.daily_volumes import daily_volume_forecast
from runledger.plans.models.job_durations import job_duration_model
from runledger.plans.models.run_failures import run_failure_model
from runledger.plans.runs.durations import task_duration_percentiles
from runledger.plans.runs.sql import SORTED_DURATIONS
from tests.compare import assert_matches_sql, run_sql, sorted_rows
from tests.samples import at, day, fact


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_single_job_runs(*outcomes):
    """Build input tables with one single-job run per `(day, state, seconds)` tuple."""
    runs, attempts = [], []
    for run_id, (day_of_month, state, seconds) in enumerate(outcomes):
        common_fields = {
            "run_id": run_id,
            "workflow_id": 1,
            "started_at": at(day_of_month),
        }
        runs.append({**common_fields, "cluster_spec": {}, "jobs": [None]})
        ended_at = at(day_of_month, seconds=seconds)
        attempt = {
            "attempt_id": run_id,
            "task_id": "watch_step_0",
            "state": state,
            "ended_at": ended_at,
        }
        attempts.append(common_fields | attempt)
    return {"workflow_runs": runs, "task_attempts": attempts}


def test_account_estimates_are_within_five_percent(spark, data_dir):
    estimates = sorted_rows(active_accounts_estimate(spark, data_dir))
    exact = run_sql(data_dir, EXACT_ACTIVE_ACCOUNTS)
    for estimate, expected in zip(estimates, sorted_rows(exact), strict=True):
        assert estimate[0] == expected[0] and estimate[1:] == pytest.approx(
            expected[1:], rel=0.05
        )


def test_sketches_stay_small_and_merge_across_loads(spark, tmp_path):
    for day_of_month, first_account_id in ((1, 0), (7, 200_000), (8, 0)):
        accounts = spark.range(first_account_id, first_account_id + 300_000).toDF(
            "account_id"
        )
        sketches = write_account_sketches(
            accounts.withColumn("ts", F.lit(day(day_of_month))), str(tmp_path)
        )
    assert all(len(row.accounts) < 20_000 for row in sketches.collect())
    weekly_estimates = [
        row[2] for row in sorted_rows(estimate_rolling_active_accounts(sketches))
    ]
    assert weekly_estimates == pytest.approx([300_000, 500_000, 500_000], rel=0.05)


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    estimates = sorted_rows(task_duration_percentiles(spark, data_dir))
    exact = run_sql(data_dir, SORTED_DURATIONS)
    for (kind, count, *percentiles), (expected_kind, durations) in zip(
        estimates, sorted_rows(exact), strict=True
    ):
        assert (kind, count) == (expected_kind, len(durations))
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize(
    ("model", "scored"),
    [
        pytest.param(run_failure_model, models.SCORED_RUNS, id="failures"),
        pytest.param(job_duration_model, models.SCORED_JOBS, id="durations"),
        pytest.param(daily_volume_forecast, models.SCORED_VOLUMES, id="volumes"),
    ],
)
def test_models_return_positive_finite_predictions_for_exactly_the_holdout_rows(
    spark, data_dir, model, scored
):
    result = model(spark, data_dir)
    assert_matches_sql(result.drop(result.columns[-1]), data_dir, scored)
    assert all(0 < row[-1] < math.inf for row in result.collect())


def test_failure_model_meets_holdout_auc_threshold(spark, large_dir, tmp_path):
    scores = sorted_rows(run_failure_model(spark, large_dir, str(tmp_path)))
    pos_scores, neg_scores = (
        [score for _, has_failed, score in scores if has_failed == label]
        for label in (True, False)
    )
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert auc >= 0.62
    assert spark.read.parquet(str(tmp_path / "quality")).first().auc == pytest.approx(
        auc
    )
    assert sorted_rows(run_failure_model(spark, large_dir)) == scores


def test_duration_model_beats_median_baseline(spark, large_dir, tmp_path):
    predictions = sorted_rows(job_duration_model(spark, large_dir, str(tmp_path)))
    [(median,)] = sorted_rows(run_sql(large_dir, models.PAST_MEDIAN_DURATION))
    error = statistics.fmean(
        abs(math.log(predicted / actual)) for *_, actual, predicted in predictions
    )
    assert error <= 0.9 * statistics.fmean(
        abs(math.log(median / actual)) for *_, actual, _ in predictions
    )
    assert spark.read.parquet(
        str(tmp_path / "quality")
    ).first().mean_log_error == pytest.approx(error)
    assert sorted_rows(job_duration_model(spark, large_dir)) == predictions


@pytest.mark.parametrize("history", [[], [(1, "success", 60), (2, "success", 60)]])
def test_models_handle_cold_start_and_have_no_target_leakage(spark, tables, history):
    def predict(model, state, seconds):
        [row] = model(
            spark, tables(**make_single_job_runs(*history, (12, state, seconds)))
        ).collect()
        return row[-1]

    assert (
        0
        < predict(run_failure_model, "failed", 1)
        == predict(run_failure_model, "success", 1)
        < 1
    )
    assert (
        0
        < predict(job_duration_model, "success", 1)
        == predict(job_duration_model, "success", 9999)
        < math.inf
    )


def test_volume_forecast_beats_per_account_mean_baseline(spark, large_dir):
    mean_by_account = dict(sorted_rows(run_sql(large_dir, models.PAST_MEAN_VOLUMES)))
    forecast = sorted_rows(daily_volume_forecast(spark, large_dir))
    squared_error = sum(
        (predicted - actual) ** 2 for _, _, actual, predicted in forecast
    )
    assert squared_error <= 0.85 * sum(
        (mean_by_account[account] - actual) ** 2 for account, _, actual, _ in forecast
    )


def test_volume_forecast_ignores_data_from_forecast_week(spark, tables):
    train_facts = [fact(1, at(3)), fact(2, at(11))]
    holdout_facts = [fact(3, at(12)), fact(3, at(12)), fact(4, at(12), account_id=2)]
    without_holdout = sorted_rows(
        daily_volume_forecast(spark, tables(daily_facts=train_facts))
    )
    with_holdout = sorted_rows(
        daily_volume_forecast(spark, tables(daily_facts=train_facts + holdout_facts))
    )
    assert [row[3] for row in without_holdout] == [row[3] for row in with_holdout]
    assert [row[2] for row in with_holdout] == [1, 0, 0, 0, 0, 0, 0]


def test_log_mining_extracts_templates_and_flags_new_failures(spark, tables, tmp_path):
    # These log lines are synthetic.
    header = "[2019-04-01 00:00:00,000] {a.py:1} INFO - "
    names = ["north", "south", "east", "west"]
    texts = [
        f"{header}copied {len(src)} rows from {src} to {dst}\n  frame\nKeyError: 'x'\nLoginError: refused for {src}\n"
        for src in names
        for dst in names
    ]
    logs = [
        {"path": str(index), "content": text, "modified_at": at(1)}
        for index, text in enumerate(texts)
    ]
    latest_log = f"{header}task done\n{header}task lost\n{header}dump:{' word' * 99}\nS3Error: gone"
    logs.append({"path": "new", "content": latest_log, "modified_at": at(20)})
    templates = log_template_mining(spark, tables(task_logs=logs), str(tmp_path))
    failed_logs = dict(
        spark.read.parquet(str(tmp_path / "failed_logs"))
        .select("path", "template")
        .collect()
    )
    assert failed_logs == dict.fromkeys(
        map(str, range(16)), "LoginError: refused for <*>"
    ) | {"new": "S3Error: gone"}
    assert sorted_rows(
        templates.select("template", "line_count", "failure_count", "is_new_failure")
    ) == [
        ("KeyError: <*>", 16, 0, False),
        ("LoginError: refused for <*>", 16, 16, False),
        ("S3Error: gone", 1, 1, True),
        ("copied <*> rows from <*> to <*>", 16, 0, False),
        (f"dump:{' word' * 99}", 1, 0, False),
        ("task done", 1, 0, False),
        ("task lost", 1, 0, False),
    ]


def test_long_errors_with_same_exception_class_keep_distinct_templates(
    spark, tables, tmp_path
):
    # These log lines are synthetic.
    causes = [
        "out of memory",
        "disk is full",
        "connection lost",
        "no such table",
        "permission denied",
    ]
    errors = [
        f"RuntimeError: padded{' ' * 70}text",
        *(f"RuntimeError: {cause} in{' column' * 70}" for cause in causes),
    ]
    logs = [
        {
            "path": text,
            "content": text,
            "modified_at": at(20 if "denied" in text else 1),
        }
        for text in errors
    ]
    templates = log_template_mining(spark, tables(task_logs=logs), str(tmp_path))
    failed_logs = dict(
        spark.read.parquet(str(tmp_path / "failed_logs"))
        .select("path", "template")
        .collect()
    )
    assert failed_logs == {text: text for text in errors}
    assert sorted_rows(
        templates.select("template", "failure_count", "is_new_failure")
    ) == [(text, 1, "denied" in text) for text in sorted(errors)]


def test_long_suffix_becomes_wildcard_only_where_enough_messages_differ(
    spark, tables, tmp_path
):
    # These log lines are synthetic.
    header = "[2019-04-01 00:00:00,000] {a.py:1} INFO - "
    names = ["north", "south", "east", "west"]
    suffix = " x" * 70
    prefixes = [
        f"RuntimeError: query failed: {cause} in"
        for cause in ("timed out", "lock lost", "disk full", "no access")
    ]
    expected = {
        prefix + f" {name}" * 70: f"{prefix} <*>"
        for prefix in prefixes
        for name in names
    }
    expected |= {
        f"OSError: no route to {name}{suffix}": f"OSError: no route to <*>{suffix}"
        for name in names
    }
    expected |= {
        text: text
        for text in ("KeyError: too few of" + f" {name}" * 70 for name in names[:3])
    }
    logs = [{"path": text, "content": text, "modified_at": at(1)} for text in expected]
    logs += [
        {
            "path": name,
            "content": f"{header}dump:" + f" {name}" * 70,
            "modified_at": at(1),
        }
        for name in names
    ]
    templates = log_template_mining(spark, tables(task_logs=logs), str(tmp_path))
    assert (
        dict(
            spark.read.parquet(str(tmp_path / "failed_logs"))
            .select("path", "template")
            .collect()
        )
        == expected
    )
    assert {row.template for row in templates.collect()} == {
        *expected.values(),
        "dump: <*>",
    }
