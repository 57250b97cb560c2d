"""Reports that run each corpus operator on the tables in a data directory, replacing large outputs with digests.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality) and `pages` (page_id, url,
html), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.documents import document_key, in_fold, text_or_empty
from runledger.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from runledger.llm.html.extract import extract_main_text, fit_extractor
from runledger.llm.language.identify import fit_language_model, identify_languages
from runledger.llm.mixing import Mixture, weights_by_rank
from runledger.llm.near_dedup.classes import near_duplicates
from runledger.llm.packing.best_fit import pack_pieces
from runledger.llm.packing.tokens import tokenize_pieces
from runledger.llm.quality.classifier import fit_quality_classifier, score_quality
from runledger.llm.quality.likelihood import (
    apply_quality_rules,
    fit_likelihood_ratio,
    sample_trusted_texts,
)
from runledger.llm.sharding import record_size, write_shards
from runledger.llm.substring_dedup.remove import remove_duplicate_substrings
from runledger.workspace import new_folder

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training to measure accuracy."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return near_duplicates(read_corpus(spark, data_dir)).drop("doc")


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Score each document with a trained quality classifier. A fifth of the labels are `held_out` from training."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(5, 0)
    scored = score_quality(
        docs,
        fit_quality_classifier(
            docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (F.col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a source mixture the same size as the corpus."""
    return Mixture(
        read_corpus(spark, data_dir), weights_by_rank(SOURCE_WEIGHTS)
    ).usage()


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_trusted: int = 50_000
) -> DataFrame:
    """Apply the quality rules to each document, using up to `max_trusted` distinct texts labelled good as reference."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    trusted_texts = sample_trusted_texts(
        docs, read_corpus(spark, data_dir, "labels"), max_trusted
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_quality_rules(docs, fit_likelihood_ratio(trusted_texts, docs))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "log_ratio")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the packing manifest for all documents. See `build_packing_manifest`."""
    return build_packing_manifest(read_corpus(spark, data_dir), tokenizer_file)


def build_packing_manifest(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each chunk of `docs` in the packed sequences, with a checksum instead of its token ids.

    The default tokenizer is loaded from the directory set in the `TOKENIZER_DIR` environment variable.
    """
    return pack_pieces(
        _tokenize_with_checksums(docs, tokenizer_file).drop("ids"), SEQUENCE_TOKENS
    )


def tokenize_and_pack(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the `build_packing_manifest` columns plus each chunk's token `ids`, ready for `assemble_sequences`."""
    return pack_pieces(_tokenize_with_checksums(docs, tokenizer_file), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to shuffled shards with balanced row counts, and return each document's shard and slot."""
    sharded = write_shards(
        read_corpus(spark, data_dir), output_dir or new_folder(spark, "shards"), shards
    )
    return sharded.select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the retained document, and a digest of the whitespace-free text."""
    docs = read_corpus(spark, data_dir)
    digest = F.sha2(remove_whitespace(text_or_empty()), 256).alias("text_sha256")
    groups = find_exact_duplicates(docs)
    # Match the join key types, including nullability, so the join reuses the deduplication shuffle.
    digests = docs.select(
        document_key().cast(groups.schema["doc"].dataType).alias("doc"), digest
    )
    return groups.join(digests.dropDuplicates(["doc"]), "doc").drop("doc")


def extract_page_texts(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Return the main text of each page and its length, using an extractor fitted on `labelled_pages`."""
    texts = extract_main_text(
        pages.select("page_id", "url", "html"), fit_extractor(labelled_pages)
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def main_texts(spark: SparkSession, data_dir: str, *, labelled_pages: str) -> DataFrame:
    """Extract each page's main text, training on `html` and `main_text` from the Parquet table `labelled_pages`."""
    return extract_page_texts(
        read_corpus(spark, data_dir, "pages"), spark.read.parquet(labelled_pages)
    )


COMMANDS = (
    main_texts,
    document_languages,
    quality_verdicts,
    quality_scores,
    exact_duplicate_groups,
    near_duplicate_classes,
    repeated_passages,
    source_mix,
    packed_pieces,
    shuffled_shards,
)


def _tokenize_with_checksums(docs: DataFrame, tokenizer_file: str | None) -> DataFrame:
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    chunks = tokenize_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))
