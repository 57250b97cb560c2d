"""Quality filtering by fixed length and repetition thresholds and a likelihood ratio, using only DataFrame operations.

Unigrams and bigrams are hashed into buckets. A document's score is the log-likelihood ratio of its buckets under the
trusted distribution versus the raw corpus distribution, in nats per n-gram (Xie et al., "Data selection for language
models via importance resampling", 2023). The threshold is fitted to the scores of the trusted texts.

Texts are assigned to folds by hash, and each fold is scored with counts from the other folds to prevent leakage.
Otherwise a trusted text would inflate its own score, and a long text would skew the raw distribution towards its own
n-grams. Texts are deduplicated before counting, since heavy duplication would shift the scores of all other texts.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.llm.documents import (
    let,
    repartition_small_input,
    text_or_empty,
    with_fields,
    extract_words,
)
from runledger.llm.quality.statistics import (
    SYMBOLS,
    count_matching_chars,
    count_duplicates,
    non_blank_lines,
    count_repeated_words,
    word_chars,
)
from runledger.operators.joins import skew_aware_join
from runledger.session import overridden
from runledger.workspace import materialized

BUCKETS = 1 << 14
FOLDS = 8

# Weights are fixed-point integers at this scale, so sums are exact and filter results never depend on rounding.
_UNITS_PER_NAT = 10_000
# By default, the aggregation's fast hash map fits only half of the (fold, bucket) keys.
_COUNTING_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
        (FOLDS * BUCKETS).bit_length()
    )
}
# Number of 64-bit masks used to flag duplicate texts. False positives shuffle more texts but do not affect counts.
_COPY_MASKS = 1 << 20


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum word count, maximum percentage of repeated words and minimum log-likelihood ratio for a document.

    If `min_log_ratio` is None, the model's fitted threshold is used.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float | None = None


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """Per-bucket log ratios of trusted to raw probability, flattened in fold-major order."""

    weights: tuple[int, ...]
    folds: int = 1
    threshold: float = -math.inf

    def per_gram(self, text: Column, words: Column) -> Column:
        """Return the mean unigram and bigram weight for the `words` of `text`, in nats, or 0 if there are no words."""
        buckets = len(self.weights) // self.folds
        # A single JSON string, constant-folded into an array, is much faster to send to the JVM than a literal per weight.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<long>")

        def sum_weights(fold_offset: Column) -> Column:
            return F.aggregate(
                _ngram_buckets(words, buckets),
                F.lit(0).cast("long"),
                lambda acc, b: acc + weights[fold_offset + b],
            )

        ngram_count = F.greatest(2 * F.size(words) - 1, F.lit(1))
        return (
            let(_assign_fold(text, self.folds) * buckets, sum_weights)
            / ngram_count
            / _UNITS_PER_NAT
        )


def sample_trusted_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    """Sample up to `max_texts` distinct texts labelled `quality` 1, by hash, so duplicates do not bias the sample."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    trusted_ids = labels.filter(
        F.isnotnull("doc_id") & (F.col("quality").cast("int") == 1)
    ).select("doc_id")
    digests = (
        skew_aware_join(texts.drop("text"), trusted_ids, ["doc_id"], "left_semi")
        .select("digest")
        .distinct()
    )
    sampled_digests = digests.orderBy("digest").limit(max_texts)
    return (
        texts.join(F.broadcast(sampled_digests), "digest", "left_semi")
        .select("text")
        .distinct()
    )


def fit_likelihood_ratio(
    trusted: DataFrame,
    raw: DataFrame,
    buckets: int = BUCKETS,
    prior_grams_per_bucket: float = 10.0,
    folds: int = FOLDS,
    thresholds: QualityThresholds = QualityThresholds(),
) -> LikelihoodRatioModel:
    """Fit n-gram weights on the distinct `text` values of both DataFrames, and a threshold on the trusted scores.

    The trusted distribution is smoothed towards the raw one with prior strength `prior_grams_per_bucket`, so a small
    trusted set does not reject texts just for having unseen n-grams. With no trusted texts, all weights are 0. A single
    fold holds nothing out, which suits a model that will score a different corpus. The threshold is always fitted on
    out-of-fold scores of the trusted texts that pass the length and repetition `thresholds`.
    """
    trusted = materialized(
        trusted.select(text_or_empty().alias("text")).distinct(), "trusted"
    )
    cv_folds = folds if folds > 1 else FOLDS
    counts = _count_ngrams(
        repartition_small_input(trusted), buckets, cv_folds, "trusted"
    ).unionByName(
        _count_ngrams(_deduplicate_texts(raw), buckets, cv_folds, "raw"),
        allowMissingColumns=True,
    )
    with overridden(raw.sparkSession, _COUNTING_CONF):
        counts = materialized(counts.fillna(0), "gram-counts")
    cv_model = LikelihoodRatioModel(
        _compute_fold_weights(counts, buckets, prior_grams_per_bucket, cv_folds),
        cv_folds,
    )
    weights = (
        cv_model.weights
        if folds > 1
        else _compute_fold_weights(counts, buckets, prior_grams_per_bucket, 1)
    )
    return LikelihoodRatioModel(
        weights,
        folds,
        _fit_threshold(apply_quality_rules(trusted, cv_model, thresholds)),
    )


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatioModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text statistics, `base_failed`, `log_ratio` and the `kept` flag. Scoring needs no shuffle.

    The statistics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`. All are 0 for null or
    empty text, which fails the length check. Thresholds are inclusive. Rows are evaluated independently, so duplicates
    are kept.
    """
    text = text_or_empty()

    def compute_stats(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            word_chars(words).alias("word_chars"),
            count_matching_chars(text, SYMBOLS).alias("n_symbols"),
            count_duplicates(non_blank_lines(text)).alias("n_dup_lines"),
            count_repeated_words(words).alias("n_repeat_words"),
            model.per_gram(text, words).alias("log_ratio"),
        )

    is_short = F.col("n_words") < thresholds.min_words
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    min_log_ratio = (
        model.threshold
        if thresholds.min_log_ratio is None
        else thresholds.min_log_ratio
    )
    base_failed = is_short | is_repetitive
    passes_ratio = F.col("log_ratio") >= min_log_ratio
    with_stats = with_fields(
        repartition_small_input(docs), let(extract_words(text), compute_stats)
    )
    return with_stats.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & passes_ratio}
    )


def _compute_fold_weights(
    counts: DataFrame, buckets: int, prior_grams_per_bucket: float, folds: int
) -> tuple[int, ...]:
    """Compute each fold's weights from the `counts` of the other folds, or from all counts if `folds` is 1."""

    def sum_out_of_fold_counts(fold: int) -> Column:
        is_included = ((F.col("fold") != fold) | F.lit(folds == 1)).cast("int")
        n_trusted, n_raw = (
            F.sum(F.col(name) * is_included) for name in ("trusted", "raw")
        )
        return F.struct(
            F.lit(fold).alias("fold"),
            n_trusted.alias("trusted"),
            (n_raw + 1).alias("raw"),
        )

    out_of_fold_counts = (
        counts.groupBy("bucket")
        .agg(F.array(*map(sum_out_of_fold_counts, range(folds))).alias("folds"))
        .select("bucket", F.inline("folds"))
    )
    fold_window = Window.partitionBy("fold")
    prior = prior_grams_per_bucket * buckets
    raw_prob = F.col("raw") / F.sum("raw").over(fold_window)
    trusted_prob = (F.col("trusted") + prior * raw_prob) / (
        F.sum("trusted").over(fold_window) + prior
    )
    weight = F.round(F.log(trusted_prob / raw_prob) * _UNITS_PER_NAT).cast("long")
    entries = out_of_fold_counts.select(
        "fold", F.struct("bucket", weight).alias("entry")
    )
    weights_by_fold = dict(
        entries.groupBy("fold")
        .agg(F.map_from_entries(F.collect_list("entry")))
        .collect()
    )
    return tuple(
        weights_by_fold.get(fold, {}).get(bucket, 0)
        for fold in range(folds)
        for bucket in range(buckets)
    )


def _fit_threshold(scored_texts: DataFrame) -> float:
    """Return the lowest non-outlier score among trusted texts that pass the base rules, minus three standard errors.

    An outlier, such as a mislabelled text, is more than four times as far below the median as the fifth percentile is.
    The margin avoids rejecting clean texts when the trusted set is small. Returns -inf with fewer than two scores.
    """
    scores = materialized(
        scored_texts.select("base_failed", "log_ratio"), "trusted-scores"
    ).filter("NOT base_failed")
    score = F.col("log_ratio")
    outlier_cutoff = scores.agg(
        F.median(score) - 4 * (F.median(score) - F.percentile(score, 0.05))
    ).first()[0]
    threshold = F.min(score) - 3 * F.try_divide(F.stddev(score), F.sqrt(F.count(score)))
    scaled_threshold = (
        scores.filter(score >= F.lit(outlier_cutoff))
        .agg(F.floor(threshold * _UNITS_PER_NAT))
        .first()[0]
    )
    return -math.inf if scaled_threshold is None else scaled_threshold / _UNITS_PER_NAT


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return distinct `text` values, shuffling and comparing only texts whose hash flags them as possible duplicates."""
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    slot = F.pmod(F.shiftright("digest", 6), F.lit(_COPY_MASKS)).alias("slot")
    bit = F.expr("shiftleft(1L, int(digest & 63))")
    duplicate_digests = texts.groupBy("digest").count().filter("count > 1")
    masks = materialized(
        duplicate_digests.groupBy(slot).agg(F.bit_or(bit).alias("mask")), "copy-masks"
    )
    with_masks = (
        repartition_small_input(texts)
        .select("*", slot)
        .join(F.broadcast(masks), "slot", "left")
    )
    is_unique = or_default(F.col("mask"), 0).bitwiseAND(bit) == 0
    return (
        with_masks.filter(is_unique)
        .select("text")
        .union(with_masks.filter(~is_unique).select("text").distinct())
    )


def _assign_fold(text: Column, folds: int) -> Column:
    return F.pmod(F.hash(text), F.lit(folds))


def _hash_ngram(buckets: int, *ngram: Column) -> Column:
    return F.pmod(F.hash(*ngram), F.lit(buckets))


def _ngram_buckets(words: Column, buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram in `words`."""
    unigrams = F.transform(words, lambda word: _hash_ngram(buckets, word))
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.transform(
        next_words,
        lambda next_word, index: _hash_ngram(buckets, words[index], next_word),
    )
    return F.concat(unigrams, bigrams)


def _count_ngrams(
    docs: DataFrame, buckets: int, folds: int, count_col: str
) -> DataFrame:
    """Count n-grams per `(fold, bucket)` into `count_col`, using the same hashing as `_ngram_buckets`.

    Spark evaluates higher-order array functions in interpreted mode. Using generators and a single numeric grouping
    key instead enables whole-stage codegen from the scan through the partial aggregation.
    """
    word_pairs = F.arrays_zip("words", F.slice("words", 2, F.size("words")))
    unigram = F.when(F.isnotnull("word"), _hash_ngram(buckets, F.col("word")))
    bigram = F.when(
        F.isnotnull("second"), _hash_ngram(buckets, F.col("word"), F.col("second"))
    )
    return (
        docs.select(
            _assign_fold(text_or_empty(), folds).alias("fold"),
            extract_words(text_or_empty()).alias("words"),
        )
        .select("fold", F.inline(word_pairs).alias("word", "second"))
        .select("fold", F.stack(F.lit(2), unigram, bigram).alias("bucket"))
        .filter("bucket IS NOT NULL")
        .groupBy((F.col("fold") * buckets + F.col("bucket")).alias("cell"))
        .agg(F.count("*").alias(count_col))
        .select(
            F.floor(F.col("cell") / buckets).alias("fold"),
            (F.col("cell") % buckets).alias("bucket"),
            count_col,
        )
    )
