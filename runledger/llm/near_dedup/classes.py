"""Cluster near-duplicate documents and keep one document per cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.documents import (
    document_key,
    doc_id_from_key,
    select_documents,
    text_or_empty,
)
from runledger.llm.near_dedup.linking import TILE_SHINGLES, link_near_duplicates
from runledger.llm.near_dedup.vectors import SimilarityConfig, build_candidate_vectors
from runledger.operators.joins import skew_aware_join
from runledger.workspace import materialized


def near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return one row per document with its key `doc`, `doc_id`, `class_id`, `class_size` and `kept`.

    Shingles are weighted by TF-IDF, with IDF computed over all distinct texts, which downweights shared boilerplate.
    Two texts are linked if they share a weighted MinHash band and their exact weighted Jaccard similarity meets the
    threshold. Each connected component is a cluster; the member with the smallest id provides `class_id` and is kept.

    Words are not normalized. A text shorter than the shingle size is treated as a single shingle, so null, empty and
    blank texts form one cluster. Rows with the same id and text count as one document.
    """
    digest = F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16).alias("digest")
    doc_digests = docs.select(
        document_key().alias("doc"),
        digest,
        F.octet_length(text_or_empty()).alias("n_bytes"),
    )
    doc_digests = materialized(doc_digests.distinct(), "members")
    n_texts, n_bytes = (
        doc_digests.select("digest", "n_bytes")
        .distinct()
        .agg(F.count("*"), F.sum("n_bytes"))
        .first()
    )

    texts = docs.select(digest, text_or_empty().alias("text"))
    vectors = materialized(
        build_candidate_vectors(texts, n_texts, n_bytes or 0, config), "vectors"
    )
    components = vectors.join(
        link_near_duplicates(vectors, config.threshold, tile_shingles), "node"
    )

    cluster_key = F.struct(
        "component", F.when(F.isnull("component"), F.col("digest")).alias("digest")
    ).alias("family")
    members = skew_aware_join(
        doc_digests, components.select("digest", "component"), ["digest"]
    ).select("doc", cluster_key)
    clusters = members.groupBy("family").agg(
        F.min("doc").alias("keeper"), F.count("*").alias("class_size")
    )
    return skew_aware_join(members, clusters, ["family"]).select(
        "doc",
        doc_id_from_key("doc").alias("doc_id"),
        doc_id_from_key("keeper").alias("class_id"),
        "class_size",
        (F.col("doc") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the kept row of each `near_duplicates` cluster, with all its original columns."""
    return select_documents(
        docs, near_duplicates(docs, config).filter("kept").select("doc"), document_key()
    )
