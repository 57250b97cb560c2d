"""Pipeline that turns raw documents into a packed training set.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
rows of `docs` unchanged. The last returns each chunk's token ids and their position in the packed sequences.

Every stage accepts nulls in any column, texts of any length and empty input, and passes extra columns through
regardless of their names. Null text is treated as empty, and ties are broken by the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger.llm.exact_dedup import drop_exact_duplicates
from runledger.llm.language.identify import fit_language_model, filter_by_language
from runledger.llm.mixing import Mixture, weights_by_rank
from runledger.llm.near_dedup.classes import drop_near_duplicates
from runledger.llm.reports import SOURCE_WEIGHTS, tokenize_and_pack, read_corpus
from runledger.workspace import materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or no clear language. Return no rows if there are no `lang` labels to train on."""
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and texts that differ only in whitespace."""
    return drop_exact_duplicates(docs)


def keep_one_of_each_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on weighted five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source to its target share. Texts with no words are dropped."""
    return Mixture(docs, weights_by_rank(SOURCE_WEIGHTS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, so an upsampled document is packed once per occurrence."""
    return tokenize_and_pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_each_copy),
    ("near_dedup", keep_one_of_each_near_copy),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name)
    return docs
