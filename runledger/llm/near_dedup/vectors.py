"""TF-IDF vectors of word shingles, with exact document frequencies.

Distinct texts are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its shingle counts,
shuffles them by hash range, and receives the corpus-wide counts in the same order. Each shingle is therefore shuffled
once per block, as six bytes, regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from runledger.llm.arrays import (
    build_binary_array,
    split_batches_by_size,
    enumerate_runs,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
)
from runledger.llm.documents import repartition_small_input
from runledger.llm.near_dedup.sampling import band_keys, weighted_minhash
from runledger.session import SHUFFLE_PARTITIONS

# Tolerance for comparing weight sums, so rounding errors never reject a pair exactly at the threshold.
ROUNDING_TOLERANCE = 1e-7

_BLOCK_BYTES, _BLOCK_TEXTS = 8 << 20, 16_384
# A posting packs the shingle hash into the upper 48 bits and the text's index within its block into the lower 16.
_TEXT_BITS, _SHINGLE_BYTES = 16, 6
_MAX_CACHED_TEXTS = 200_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A pair with similarity s shares a band with probability `1 - (1 - s ** band_samples) ** bands`; with the defaults
    this is 0.9999 at the threshold.

    IDF downweights boilerplate, but would also downweight the shingles shared by a large cluster of near-duplicates.
    To counter this, all counts are smoothed by `common_share` of the corpus size, so shingles rarer than that get
    roughly equal weights in a corpus of any size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_samples: int = 5
    common_share: float = 0.01

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_samples) < 1
        ):
            raise ValueError(
                f"the threshold must lie in (0, 1] and all counts must be positive: {self}"
            )

    def idf(self, doc_freqs: np.ndarray, n_texts: int) -> np.ndarray:
        smoothing = 1 + self.common_share * n_texts
        return 1 + np.log((n_texts + smoothing) / (doc_freqs + smoothing))


class _Postings(NamedTuple):
    """A block's inverted index: parallel arrays of shingle, text index and term frequency, sorted by shingle."""

    shingles: np.ndarray
    texts: np.ndarray
    repeats: np.ndarray


def build_candidate_vectors(
    texts: DataFrame, n_texts: int, n_bytes: int, config: SimilarityConfig
) -> DataFrame:
    """Build the TF-IDF vector and band keys for each distinct `(digest, text)` that could have a near-duplicate.

    Only shingles that also occur in another text can match, so a text is safely pruned if the fraction of its weight
    on such shingles is below the threshold. In most corpora this removes most texts. Each remaining text gets a
    `node` id, its `total` weight, `rarity` (mean IDF), `bands`, and its shared `shingles` with their `weights`.
    `n_texts` and `n_bytes` are the count and total size of the distinct texts.
    """
    min_blocks = math.ceil(max(n_bytes / _BLOCK_BYTES, n_texts / _BLOCK_TEXTS))
    n_blocks = max(
        min_blocks, min(SHUFFLE_PARTITIONS.value(texts.sparkSession), n_texts // 100), 1
    )
    blocks = (
        repartition_small_input(texts)
        .mapInArrow(
            partial(_hash_words, least=config.shingle_words),
            "digest binary, words binary",
        )
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks)))
    )
    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda block: _count_block_doc_frequencies(
            block, n_blocks, config.shingle_words
        ),
        "range long, block long, shingles binary, counts binary",
    )
    doc_freqs = partial_counts.groupBy("range").applyInArrow(
        _sum_doc_frequencies, "range long, block long, counts binary"
    )
    schema = "node long, digest binary, total double, rarity double, bands array<long>, shingles binary, weights binary"
    cogrouped = blocks.groupBy("block").cogroup(doc_freqs.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, global_counts: _build_tfidf_vectors(
            block, global_counts, n_texts, config
        ),
        schema,
    )


def _hash_words(
    batches: Iterator[pa.RecordBatch], least: int
) -> Iterator[pa.RecordBatch]:
    """Encode each text as 32-bit word hashes, padded to `least` words. Skip texts this task has recently seen."""
    seen: set[bytes] = set()
    for batch in split_batches_by_size(batches, "text", _BLOCK_BYTES):
        if len(seen) > _MAX_CACHED_TEXTS:
            seen.clear()
        unseen = {
            digest: row
            for row, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(unseen)
        batch = batch.take(pa.array(unseen.values(), pa.int64()))
        tokens = pc.ascii_split_whitespace(batch["text"])
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxh32_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
            np.uint32,
        )
        word_counts = np.bincount(
            tokens.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(batch),
        )
        offsets, (text_indices, positions) = lengths_to_offsets(
            word_counts.clip(least)
        ), enumerate_runs(word_counts)
        padded = np.zeros(offsets[-1], np.uint32)
        padded[offsets[text_indices] + positions] = hashes[words.indices.to_numpy()]
        yield pa.record_batch(
            {"digest": batch["digest"], "words": build_binary_array(padded, offsets)}
        )


def _deduplicate_texts(block: pa.Table) -> pa.Table:
    row_by_digest = {
        digest: row for row, digest in enumerate(block["digest"].to_pylist())
    }
    return block.take([row_by_digest[digest] for digest in sorted(row_by_digest)])


def _build_postings(texts: pa.Table, shingle_words: int) -> _Postings:
    data, offsets = flatten_bytes(texts["words"])
    words = splitmix64(data.view(np.uint32).astype(np.uint64))
    offsets = offsets // 4
    hashes = np.zeros(len(words) - shingle_words + 1, np.uint64)
    for position, factor in enumerate(
        splitmix64(np.arange(1, shingle_words + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        hashes += words[position : position + len(hashes)] * factor
    text_indices, positions = enumerate_runs(np.diff(offsets) - shingle_words + 1)
    entries = np.sort(
        hashes[offsets[text_indices] + positions] >> _TEXT_BITS << _TEXT_BITS
        | text_indices.view(np.uint64)
    )
    bounds = run_offsets(entries)
    entries = entries[bounds[:-1]]
    return _Postings(entries >> _TEXT_BITS, entries.astype(np.uint16), np.diff(bounds))


def _count_block_doc_frequencies(
    block: pa.Table, n_ranges: int, shingle_words: int
) -> pa.Table:
    """Return one row per hash range with the block's shingles in that range and their local document frequencies."""
    posting_shingles = _build_postings(
        _deduplicate_texts(block), shingle_words
    ).shingles
    bounds = run_offsets(posting_shingles)
    shingles = posting_shingles[bounds[:-1]]
    ranges = shingles // math.ceil(256**_SHINGLE_BYTES / n_ranges)
    range_offsets = run_offsets(ranges)
    packed = (
        shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_SHINGLE_BYTES].ravel()
    )
    return pa.table(
        {
            "range": ranges[range_offsets[:-1]].astype(np.int64),
            "block": pa.repeat(block["block"][0], len(range_offsets) - 1),
            "shingles": build_binary_array(packed, range_offsets * _SHINGLE_BYTES),
            "counts": build_binary_array(
                np.diff(bounds).astype(np.uint16), range_offsets
            ),
        }
    )


def _sum_doc_frequencies(questions: pa.Table) -> pa.Table:
    """Sum one hash range's partial counts across blocks and return the totals in each block's shingle order."""
    packed, offsets = flatten_bytes(questions["shingles"])
    shingles = np.zeros(len(packed) // _SHINGLE_BYTES, "<u8")
    shingles.view(np.uint8).reshape(-1, 8)[:, :_SHINGLE_BYTES] = packed.reshape(
        -1, _SHINGLE_BYTES
    )
    order = np.argsort(shingles)
    bounds = run_offsets(shingles[order])
    sums = np.add.reduceat(
        flatten_bytes(questions["counts"])[0].view(np.uint16)[order],
        bounds[:-1],
        dtype=np.int64,
    )
    totals = np.empty(len(shingles), np.float32)
    totals[order] = np.repeat(sums, np.diff(bounds))
    counts = build_binary_array(totals, offsets // _SHINGLE_BYTES)
    return pa.table(
        {"range": questions["range"], "block": questions["block"], "counts": counts}
    )


def _build_tfidf_vectors(
    block: pa.Table, global_counts: pa.Table, n_texts: int, config: SimilarityConfig
) -> pa.Table:
    block = _deduplicate_texts(block)
    shingles, text_indices, term_freqs = _build_postings(block, config.shingle_words)
    counts = flatten_bytes(global_counts.sort_by("range")["counts"])[0].view(np.float32)
    doc_freqs = np.repeat(counts, np.diff(run_offsets(shingles)))
    weights = (term_freqs * config.idf(doc_freqs, n_texts)).astype(np.float32)
    totals = np.bincount(text_indices, weights)
    is_candidate = (
        np.bincount(text_indices, weights * (doc_freqs > 1))
        >= (config.threshold - ROUNDING_TOLERANCE) * totals
    )

    candidates = np.flatnonzero(is_candidate)
    entries = np.flatnonzero(is_candidate[text_indices])
    entries = entries[np.argsort(text_indices[entries], kind="stable")]
    n_samples = config.bands * config.band_samples
    signatures = weighted_minhash(
        shingles[entries],
        weights[entries],
        run_offsets(text_indices[entries]),
        n_samples,
    )
    bands = pa.FixedSizeListArray.from_arrays(
        band_keys(signatures, config.bands).ravel(), config.bands
    )
    shared_entries = entries[doc_freqs[entries] > 1]
    offsets = run_offsets(text_indices[shared_entries])
    return pa.table(
        {
            "node": (block["block"][0].as_py() << _TEXT_BITS) + candidates,
            "digest": block["digest"].take(candidates),
            "total": totals[candidates],
            "rarity": (totals / np.bincount(text_indices, term_freqs))[candidates],
            "bands": bands.cast(pa.list_(pa.int64())),
            "shingles": build_binary_array(shingles[shared_entries], offsets),
            "weights": build_binary_array(weights[shared_entries], offsets),
        }
    )
