"""Train a language classifier on labelled documents and predict the language of each text."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.arrays import flatten_bytes
from runledger.llm.documents import (
    repartition_small_input,
    uniform,
    unique_column_name,
    text_or_empty,
    with_fields,
)
from runledger.llm.language.network import ByteGru, train
from runledger.workspace import materialized

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_EXCERPT_CHARS = 256


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language for each label. With no training data, `languages` is empty and `network` is None."""

    languages: tuple[str, ...]
    network: ByteGru | None

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return `(lang_pred, score)` for each text: the most likely language and its mean per-byte probability."""
        probs = (
            self.network.text_probabilities(*flatten_bytes(texts))
            if self.languages
            else np.empty((len(texts), 0))
        )
        scores = np.column_stack([np.zeros(len(texts)), probs])
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1).round(5).clip(0, 1)],
            ["lang_pred", "score"],
        )


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 2000,
    max_texts: int = 512_000,
    units: int | None = None,
    steps: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, ignoring rows with a null language or no letters.

    Stratified sampling takes one excerpt each from about `texts_per_language` texts per language, to balance rare
    and common languages. At most `max_texts` excerpts are collected to the driver. That limit is split evenly across
    languages, and each gets at least one excerpt. Raises `ValueError` if there are more languages than `max_texts`.
    Excerpts are deduplicated. By default, the hidden `units` and training `steps` scale with the number of languages.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    rand = uniform(seed, "text")
    has_letter = F.col("text").rlike(_LETTER_PATTERN)
    counts = labelled.groupBy("lang").agg(
        F.count("*").alias("count"), F.min(F.when(has_letter, rand)).alias("lowest")
    )
    counts = materialized(counts.filter("lowest IS NOT NULL"), "languages")
    n_languages = counts.count()
    if not n_languages:
        return LanguageModel((), None)
    if n_languages > max_texts:
        raise ValueError(
            f"{n_languages} languages cannot be learnt from {max_texts} texts; raise max_texts"
        )
    max_per_language = max_texts // n_languages
    is_sampled = (rand * F.col("count") < min(texts_per_language, max_per_language)) | (
        rand == F.col("lowest")
    )
    start = (
        uniform(seed + 1, "text")
        * F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0))
        + 1
    )
    sort_key = uniform(seed, "lang", "excerpt")
    sample = (
        labelled.join(F.broadcast(counts), "lang")
        .filter(is_sampled & has_letter)
        .select(
            "lang",
            F.substring("text", start.cast("int"), _EXCERPT_CHARS)
            .cast("binary")
            .alias("excerpt"),
        )
        .distinct()
        .withColumns(
            {
                "order": sort_key,
                "rank": F.row_number().over(
                    Window.partitionBy("lang").orderBy(sort_key)
                ),
            }
        )
        .filter(F.col("rank") <= max_per_language)
        .toArrow()
        .sort_by("order")
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    units = units or 8 * math.ceil(math.sqrt(len(languages) / 6))
    steps = steps or max(200, 40 * len(languages))
    return LanguageModel(
        tuple(languages),
        train(sample["excerpt"].to_pylist(), labels, units, steps, seed),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, averaged over all bytes of the text, without a shuffle.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model has no languages. Ties
    resolve to the language that sorts first. Rows are scored independently, so duplicates are preserved.
    """
    return with_fields(repartition_small_input(docs), _predict_language(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Rows are returned unchanged.
    """
    temp_col = unique_column_name(docs, "language")
    allowed = model.languages if languages is None else languages
    predicted = with_fields(
        repartition_small_input(docs),
        F.struct(_predict_language(model).alias(temp_col)),
    )
    language = F.col(temp_col)["lang_pred"]
    score = F.col(temp_col)["score"]
    return predicted.filter(
        language.isin(*allowed) & (language != UNDETERMINED) & (score >= min_score)
    ).drop(temp_col)


def _predict_language(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    text = F.when(text_or_empty().rlike(_LETTER_PATTERN), text_or_empty()).otherwise("")
    return F.arrow_udf(predict, "lang_pred string, score double")(text)
