"""Test the quality rules against Python and SQL references, and the classifier against held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from runledger.llm import sql
from runledger.llm.quality.classifier import fit_quality_classifier, score_quality
from runledger.llm.quality.likelihood import (
    LikelihoodRatioModel,
    apply_quality_rules,
    fit_likelihood_ratio,
)
from runledger.llm.quality.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic
from runledger.llm.reports import quality_scores, quality_verdicts, read_corpus
from runledger.workspace import materialized
from tests.compare import assert_matches_sql, get_physical_plan, sorted_rows
from tests.llm.samples import documents, prose, with_clashing_columns, split_words
from tests.samples import frame

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
NEUTRAL = LikelihoodRatioModel((0,))

pytestmark = pytest.mark.usefixtures("spark")


def junk(seed):
    """Generate synthetic spam by appending `$$$` to every word of a sample text."""
    return " ".join(f"{word}$$$" for word in prose(seed).split())


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference():
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "ab",
        "😀",
        "<é>",
        " ",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        "a b c a b c",
        "ab c d x a bc d",
        prose(1, 150_000),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(150)]
    verdicts_df = apply_quality_rules(documents(texts), NEUTRAL)
    assert sorted_rows(verdicts_df.select("doc_id", *COUNT_COLUMNS)) == [
        (n, *reference_counts(text)) for n, text in enumerate(texts)
    ]


def test_thresholds_are_inclusive_and_duplicates_are_preserved():
    def make_text(num_repeated, num_unique):
        return " ".join(["x"] * num_repeated + [f"w{i}" for i in range(num_unique)])

    rows = [
        (1, make_text(0, 49)),
        (2, make_text(0, 50)),
        *[(None, make_text(30, 30))] * 2,
        (4, make_text(31, 30)),
        (5, None),
    ]
    verdicts_df = apply_quality_rules(with_clashing_columns(documents(rows)), NEUTRAL)
    assert [row.kept for row in verdicts_df.collect()] == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert not any(
        operator in get_physical_plan(verdicts_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert apply_quality_rules(
        documents([]), fit_likelihood_ratio(documents([]), documents([]))
    ).isEmpty()


def test_log_ratio_matches_smoothed_distributions():
    raw_df = documents(["a b", "a c", "c"])
    model = fit_likelihood_ratio(
        raw_df.filter("doc_id = 0"),
        raw_df,
        buckets=1000,
        prior_grams_per_bucket=0.002,
        folds=1,
    )
    trusted_counts = Counter(["a", "b", "ab"])
    raw_counts = {"a": 3, "b": 2, "c": 3, "ab": 2, "ac": 2}
    weights = {
        ngram: math.log((trusted_counts[ngram] + 2 * n / 12) / (3 + 2) / (n / 12))
        for ngram, n in raw_counts.items()
    }
    expected = [
        np.mean([weights[ngram] for ngram in ngrams])
        for ngrams in (["a", "b", "ab"], ["a", "c", "ac"], ["c"])
    ]
    assert [
        row.log_ratio for row in apply_quality_rules(raw_df, model).collect()
    ] == pytest.approx(expected, abs=1e-4)
    assert not any(fit_likelihood_ratio(documents([]), raw_df).weights)


def test_counts_all_ngrams_in_long_text_and_ignores_blank_texts():
    blank_texts, repeats = [None, "", " \n"], 200_000
    trusted_df = documents(["b", *blank_texts])
    raw_df = with_clashing_columns(documents(["a " * repeats + "b", *blank_texts]))
    model = fit_likelihood_ratio(
        trusted_df, raw_df, buckets=1000, prior_grams_per_bucket=0.002, folds=1
    )
    raw_counts = {"a": repeats + 1, "b": 2, "aa": repeats, "ab": 2}
    raw_probability = raw_counts["b"] / sum(raw_counts.values())
    expected = math.log((1 + 2 * raw_probability) / (1 + 2) / raw_probability)
    assert apply_quality_rules(
        documents(["b"]), model
    ).first().log_ratio == pytest.approx(expected, abs=1e-4)


def test_score_is_unaffected_by_own_duplicates_or_trusted_set_membership():
    text = prose("judged")
    other_texts = [prose(seed) for seed in range(40)]

    def fit_and_score(trusted_texts, raw_texts):
        model = fit_likelihood_ratio(
            documents(trusted_texts), documents(raw_texts), buckets=256
        )
        return apply_quality_rules(documents([text]), model).first().log_ratio

    baseline = fit_and_score(other_texts[:20], [*other_texts, text])
    assert baseline != 0
    assert (
        baseline
        == fit_and_score(other_texts[:20], [*other_texts, *[text] * 500])
        == fit_and_score([*other_texts[:20], text], [*other_texts, text])
    )


def test_heavily_duplicated_text_does_not_affect_other_verdicts(spark, tmp_path):
    texts = [*map(prose, range(50)), *map(junk, range(50, 60))]

    def compute_verdicts(num_duplicates):
        data_dir = tmp_path / str(num_duplicates)
        docs_df = documents([*texts, *[texts[0]] * num_duplicates])
        docs_df.write.parquet(str(data_dir / "documents.parquet"))
        is_good = ~F.col("text").contains("$")
        docs_df.select("doc_id", is_good.cast("int").alias("quality")).write.parquet(
            str(data_dir / "labels.parquet")
        )
        return sorted_rows(
            quality_verdicts(spark, str(data_dir), max_trusted=40).select(
                "doc_id", "kept", "log_ratio"
            )
        )

    baseline = compute_verdicts(0)
    assert {doc_id for doc_id, kept, _ in baseline if kept} == set(range(50))
    assert Counter(compute_verdicts(30)) == Counter(
        [*baseline, *((doc_id, *baseline[0][1:]) for doc_id in range(60, 90))]
    )


def test_threshold_adapts_to_score_scale_and_ignores_mislabelled_spam():
    clean_texts = [prose(seed) for seed in range(80)]
    trusted_df = documents([*clean_texts[:60], junk(80)])
    raw_df = documents([*clean_texts, *map(junk, range(80, 100))])
    verdicts = apply_quality_rules(
        raw_df,
        fit_likelihood_ratio(trusted_df, raw_df, 1024, prior_grams_per_bucket=1000),
    ).collect()
    assert all(abs(row.log_ratio) < 0.02 for row in verdicts)
    assert {row.doc_id for row in verdicts if row.kept} == set(range(80))


def test_rules_match_reference_sql_and_filter_low_quality_documents(spark, typical_dir):
    verdicts_df = materialized(quality_verdicts(spark, typical_dir), "verdicts")
    assert_matches_sql(
        verdicts_df.drop("kept", "log_ratio"), typical_dir, sql.QUALITY_COUNTS
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_corpus(spark, typical_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_lasso_converges_and_drops_uninformative_features():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(2000, bool), rng.random((2000, 12)) < 0.4])
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(1 - 3 * features[:, 1] + 2 * features[:, 2]))
    ).astype(int)
    penalties = np.array([0, *[0.015] * 12])
    weights = fit_lasso_logistic(features, labels, penalties)
    gradient = (1 / (1 + np.exp(-(features @ weights))) - labels) @ features / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert gradient[:3] == pytest.approx(-(np.sign(weights) * penalties)[:3], abs=1e-4)
    assert (np.abs(gradient[3:]) <= 0.015).all()


def test_rule_ensemble_learns_conjunction_and_compiles_to_spark_expression():
    x, y, noise = np.random.default_rng(1).random((3, 3000))
    model = fit_rule_ensemble(
        {"x": x, "y": y, "noise": noise},
        ((x > 0.5) & (y < 0.3)).astype(int),
        20,
        3,
        1e-3,
        0,
    )
    features_df = frame(
        "x double, y double, noise double",
        [(0.9, 0.1, 0.5), (0.9, 0.9, 0.5), (0.1, 0.1, 0.5)],
    )
    scores = [
        row[0] for row in features_df.select(model.probability(F.struct("*"))).collect()
    ]
    assert scores == pytest.approx([1, 0, 0], abs=0.05)
    assert len(model.weights) < 25 and " and " in str(model)


def test_classifier_predicts_held_out_labels(spark, typical_dir):
    scores_df = quality_scores(spark, typical_dir)
    held_out = (
        scores_df.filter("held_out")
        .join(read_corpus(spark, typical_dir, "labels"), "doc_id")
        .collect()
    )
    assert (
        len(held_out) > 50
        and np.mean([row.predicted == row.quality for row in held_out]) > 0.95
    )
    assert not any(
        operator in get_physical_plan(scores_df) for operator in ("Python", "Arrow")
    )


def test_classifier_handles_edge_case_rows_and_labels():
    texts = [junk(seed) if seed % 2 else prose(seed) for seed in range(40)]
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(40)),
        (0, 1),
        (None, 1),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    model = fit_quality_classifier(
        with_clashing_columns(documents(texts)),
        frame("doc_id long, quality int", labels),
    )
    rows = [
        (None, prose(77)),
        (None, prose(77)),
        (1, junk(77)),
        (2, None),
        (3, ""),
        (4, junk(78) * 1000),
    ]
    clean_score, duplicate_score, spam_score, null_score, empty_score, long_score = (
        row.score
        for row in score_quality(
            with_clashing_columns(documents(rows)), model
        ).collect()
    )
    assert (
        clean_score == duplicate_score > 0.9
        and spam_score < 0.1
        and 0 < null_score == empty_score < 1
        and 0 < long_score < 1
    )


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(0, 1)], 2 / 3)])
def test_classifier_falls_back_to_smoothed_prior_without_both_classes(labels, score):
    model = fit_quality_classifier(
        documents(["text"]), frame("doc_id long, quality int", labels)
    )
    assert score_quality(documents(["other"]), model).first().score == pytest.approx(
        score
    )
    assert score_quality(documents([]), model).isEmpty()
