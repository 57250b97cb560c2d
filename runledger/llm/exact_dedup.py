"""Exact document deduplication, ignoring whitespace, using composable polynomial fingerprints.

A fingerprint interprets the bytes as a base-256 integer modulo a prime (Karp and Rabin, 1987). Since
`hash(a + b) = hash(a) * 256 ** len(b) + hash(b)`, the chunks of a large document can be hashed by different
tasks. Fingerprints can collide, so each candidate is verified against its canonical document, chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.llm.documents import (
    WHITESPACE,
    document_key,
    doc_id_from_key,
    let,
    select_documents,
    repartition_small_input,
    text_or_empty,
)
from runledger.operators.joins import skew_aware_join
from runledger.session import SHUFFLE_PARTITIONS, overridden
from runledger.workspace import materialized

# A safe prime whose square fits Spark's 38-digit decimals.
MODULUS = 1_999_999_999_999_994_999
CHUNK_BYTES = 64 << 10

_FINGERPRINT_COLUMNS = ["n_bytes", "fingerprint"]
# Duplicate groups are salted into buckets of about this size, with the canonical document replicated to each.
_COPIES_PER_SALT = 32
# Bloom filter bits per candidate, for a false positive rate of about 1 in 2,000.
_BLOOM_BITS_PER_KEY = 16


def remove_whitespace(text: Column) -> Column:
    """Remove whitespace and return the UTF-8 bytes used to compare texts."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text).cast(
        "binary"
    )


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Return one row per document with its key `doc`, `doc_id`, `keep_id`, `group_size` and `kept`.

    Among texts that are equal ignoring whitespace, keep the longest original, breaking ties by smallest id. Null,
    empty and blank texts form one group. Rows with the same id and text count as one document. The result is
    exact for any `modulus`: documents that fail verification are regrouped among themselves.
    """
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    hashes = materialized(
        fingerprints(texts, chunk_bytes, modulus, counted=True), "fingerprints"
    )
    pending, verified = hashes, []
    while True:
        canonical = F.min(F.struct(-F.col("n_chars"), "doc"))["doc"].alias("keeper")
        groups = (
            pending.groupBy(*_FINGERPRINT_COLUMNS)
            .agg(canonical, F.count("*").alias("claimed"))
            .filter("claimed > 1")
        )
        candidates = materialized(
            skew_aware_join(pending, groups, _FINGERPRINT_COLUMNS, "inner"), "claims"
        )
        collisions = _find_hash_collisions(candidates, texts, chunk_bytes)
        verified.append(
            candidates.join(collisions, "doc", "left_anti").select("doc", "keeper")
        )
        if collisions.isEmpty():
            break
        pending = candidates.join(collisions, "doc", "left_semi").select(
            *pending.columns
        )

    members = reduce(DataFrame.union, verified)
    with_sizes = skew_aware_join(
        members,
        members.groupBy("keeper").agg(F.count("*").alias("group_size")),
        ["keeper"],
    )
    singleton_defaults = {
        "keeper": F.coalesce("keeper", "doc"),
        "group_size": or_default("group_size", 1),
    }
    assignments = (
        hashes.select("doc")
        .join(with_sizes, "doc", "left")
        .withColumns(singleton_defaults)
    )
    is_canonical = (F.col("doc") == F.col("keeper")).alias("kept")
    return assignments.select(
        "doc",
        doc_id_from_key("doc").alias("doc_id"),
        doc_id_from_key("keeper").alias("keep_id"),
        "group_size",
        is_canonical,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the canonical row of each `find_exact_duplicates` group, with all its columns."""
    return select_documents(
        docs, find_exact_duplicates(docs).filter("kept").select("doc"), document_key()
    )


def fingerprints(
    texts: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MODULUS,
    counted: bool = False,
) -> DataFrame:
    """Compute `(doc, n_chars, n_bytes, fingerprint)` per distinct `(doc, text)`, independent of `chunk_bytes`.

    Single-chunk texts are hashed map-side. The chunks of longer texts are repartitioned across all tasks.
    If `counted` is true, add an `n_rows` column with each document's number of occurrences.
    """
    hash_chunk = _chunk_hasher(modulus)
    is_long = F.octet_length("text") > chunk_bytes
    metadata_cols = ["doc", F.length("text").alias("n_chars")]
    content = remove_whitespace(F.col("text"))
    short_hashes = repartition_small_input(texts.filter(~is_long)).select(
        *metadata_cols, hash_chunk(content).alias("print")
    )
    n_rows = F.count_if(F.col("chunk_no") == 0).alias("n_rows")
    long_hashes = (
        texts.filter(is_long)
        .select(*metadata_cols, _explode_chunks(content, chunk_bytes))
        .repartition("doc", "chunk_no")
        .withColumn("part", F.struct("chunk_no", hash_chunk("chunk").alias("print")))
        .groupBy("doc", "n_chars")
        .agg(
            _combine_fingerprints(
                F.sort_array(F.collect_set("part"))["print"], modulus
            ).alias("print"),
            n_rows,
        )
    )
    columns = ["doc", "n_chars", "print.n_bytes", "print.fingerprint", "n_rows"]
    all_hashes = (
        short_hashes.withColumn("n_rows", F.lit(1))
        .select(*columns)
        .union(long_hashes.select(*columns))
    )
    hashes = all_hashes.groupBy("doc", "n_chars", *_FINGERPRINT_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows")
    )
    return hashes if counted else hashes.drop("n_rows")


def _chunk_hasher(modulus: int) -> Callable[..., Column]:
    """Build a UDF returning a chunk's length, fingerprint and `shift`, the multiplier for the preceding fingerprint."""

    def hash_chunks(chunks: pa.Array) -> pa.Array:
        hashes = [
            (len(chunk), int.from_bytes(chunk) % modulus, pow(256, len(chunk), modulus))
            for chunk in (value.as_py() for value in chunks)
        ]
        return pa.array(
            hashes,
            pa.struct(dict.fromkeys([*_FINGERPRINT_COLUMNS, "shift"], pa.int64())),
        )

    return F.arrow_udf(hash_chunks, "n_bytes long, fingerprint long, shift long")


def _combine_fingerprints(parts: Column, modulus: int) -> Column:
    def merge(acc: Column, part: Column) -> Column:
        shifted = acc["fingerprint"].cast("decimal(19,0)") * part["shift"].cast(
            "decimal(19,0)"
        )
        fingerprint = ((shifted + part["fingerprint"]) % modulus).cast("long")
        return F.struct(
            (acc["n_bytes"] + part["n_bytes"]).alias("n_bytes"),
            fingerprint.alias("fingerprint"),
        )

    return F.aggregate(
        parts,
        F.struct(*(F.lit(0).cast("long").alias(name) for name in _FINGERPRINT_COLUMNS)),
        merge,
    )


def _explode_chunks(content: Column, size: int) -> Column:
    """Explode `content` into `(chunk_no, chunk)` rows. Empty content yields one empty chunk."""

    def split_chunks(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(size))
        return F.transform(starts, lambda start: F.substring(data, start, size))

    return F.posexplode(let(content, split_chunks)).alias("chunk_no", "chunk")


def _find_hash_collisions(
    candidates: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return candidates that differ from their canonical document, comparing chunks within each salt bucket."""
    n_candidates, max_rows_per_doc = candidates.agg(
        F.count("*"), F.max("n_rows")
    ).first()
    if not n_candidates:
        return candidates.select("doc")
    # This predicate is always true, but Spark only builds a Bloom filter from a join side that has a predicate.
    candidate_texts = skew_aware_join(
        texts,
        candidates.filter("claimed > 1").select("doc", "keeper", "claimed"),
        ["doc"],
        "inner",
    )
    # Repeated rows get the same salt. Dropping them costs a shuffle, so only do it if they would skew a bucket.
    if max_rows_per_doc > _COPIES_PER_SALT:
        candidate_texts = candidate_texts.distinct()
    n_salts = F.least(
        F.ceil(F.col("claimed") / _COPIES_PER_SALT),
        F.lit(4 * SHUFFLE_PARTITIONS.value(texts.sparkSession)),
    )
    is_copy = F.col("doc") != F.col("keeper")
    salts = F.when(is_copy, F.array(F.pmod(F.xxhash64("doc"), n_salts))).otherwise(
        F.sequence(F.lit(0), n_salts - 1)
    )
    chunk_cols = _explode_chunks(remove_whitespace(F.col("text")), chunk_bytes)
    chunks = candidate_texts.select("doc", "keeper", "claimed", chunk_cols).withColumn(
        "lane", F.explode(salts)
    )
    window = Window.partitionBy("keeper", "lane", "chunk_no").orderBy(is_copy)
    differs = F.col("chunk") != F.first("chunk").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    collisions = (
        chunks.select("doc", differs.alias("differs"))
        .filter("differs")
        .select("doc")
        .distinct()
    )
    with overridden(texts.sparkSession, _bloom_filter_conf(n_candidates)):
        return materialized(collisions, "refuted")


def _bloom_filter_conf(n_keys: int) -> dict[str, str]:
    """Return Bloom filter settings so a join with `n_keys` keys drops most unmatched rows before the shuffle.

    Spark caps the filter at `bloomFilter.maxNumBits`, 8 MB by default. Saturation only adds false positives.
    """
    settings = {
        "runtimeFilter.number.threshold": 1,
        "runtime.bloomFilter.applicationSideScanSizeThreshold": 0,
        "runtime.bloomFilter.creationSideThreshold": (1 << 63) - 1,
        "runtime.bloomFilter.expectedNumItems": n_keys,
        "runtime.bloomFilter.maxNumItems": n_keys,
        "runtime.bloomFilter.numBits": n_keys * _BLOOM_BITS_PER_KEY,
    }
    return {
        f"spark.sql.optimizer.{name}": str(value) for name, value in settings.items()
    }
