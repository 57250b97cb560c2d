"""Train interpretable quality rules on labelled documents and use them to score a corpus in the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import once
from runledger.llm.documents import (
    bounded_sample,
    repartition_small_input,
    uniform,
    unique_column_name,
    text_or_empty,
)
from runledger.llm.quality.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from runledger.llm.quality.statistics import text_statistics


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int, seed: int = 0
) -> DataFrame:
    """Sample up to `max_labels` `(doc_id, quality)` labels, broadcast-join them to `docs` and return `(text, quality)`.

    Labels other than 0 and 1, or with no matching document, are ignored. A document with both labels yields an
    example for each.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sampled_labels = bounded_sample(valid_labels, max_labels, seed)
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.05,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the `text_statistics` of `sample_labelled_texts`. Print the model to inspect its rules.

    Features are computed in Spark, and at most `max_examples` distinct examples are collected to the driver. A higher
    `penalty` yields fewer rules. Without labels, every text scores 0.5.
    """
    texts = sample_labelled_texts(
        repartition_small_input(docs), labels, max_examples, seed
    )
    with_stats = texts.select(
        "quality", once(text_statistics(F.col("text"))).alias("statistics")
    )
    deduplicated = with_stats.select("quality", "statistics.*").distinct()
    examples = (
        deduplicated.orderBy(uniform(seed, *deduplicated.columns))
        .limit(max_examples)
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in examples.column_names[1:]}
    return fit_rule_ensemble(
        features, examples["quality"].to_numpy(), n_trees, max_depth, penalty, seed
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add `score`, the probability that the text is high quality. Scoring needs no shuffle or Python UDF.

    Null text is scored as empty text, whose statistics are all 0. Rows are scored independently, so duplicates are kept.
    """
    stats_col = unique_column_name(docs, "statistics")
    with_stats = repartition_small_input(docs).withColumn(
        stats_col, once(text_statistics(text_or_empty()))
    )
    return with_stats.withColumn("score", model.probability(F.col(stats_col))).drop(
        stats_col
    )
