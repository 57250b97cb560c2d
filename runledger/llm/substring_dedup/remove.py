"""Remove duplicate substrings from a corpus, following the suffix array approach of Lee et al. (2022).

A global suffix array would be many times the size of the corpus, so only candidate duplicates are sorted, in
separate buckets:

1. Hash the anchors of each text, about one per 35 bytes, and count their occurrences.
2. Shuffle the excerpt around each repeated anchor to that anchor's bucket. Identical excerpts are deduplicated
   map-side. To avoid skew, the windows of very frequent anchors are partitioned individually by content hash.
3. Sort the suffixes in each bucket and report every occurrence of a window except the earliest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.arrays import (
    build_binary_array,
    split_batches_by_size,
    enumerate_runs,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
)
from runledger.llm.documents import (
    document_key,
    repartition_small_input,
    unique_column_name,
    text_or_empty,
    with_fields,
)
from runledger.llm.substring_dedup.anchors import (
    MIN_WINDOW_BYTES,
    AnchorRuns,
    find_anchor_runs,
    hash_strings,
)
from runledger.llm.substring_dedup.buckets import (
    POSITION_COLUMNS,
    BucketSorter,
    deduplicate_excerpts,
)
from runledger.operators.joins import skew_aware_join
from runledger.workspace import materialized

WINDOW_BYTES = 100
# An anchor with more excerpts than this is treated as a hot key and split across buckets.
BUCKET_EXCERPTS = 1024

_BATCH_BYTES = 8 << 20
_SPAN_SCHEMA = "id long, variant long, start long, end long"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_excerpts: int = BUCKET_EXCERPTS
) -> DataFrame:
    """Add `removed`, the merged duplicate byte ranges `(start, end)`, and `kept_bytes`, the remaining content.

    A byte is removed if it is part of a `window`-byte substring that also occurs earlier, either in a document with
    a smaller id or at a lower offset in the same document. Matches may overlap but never span documents. They ignore
    character boundaries, so `kept_bytes` is binary. Null text is treated as empty, and text shorter than the window
    is unchanged. Rows with the same id and text count as one document: they get the same result and are not
    deduplicated against each other.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    duplicate_spans = find_duplicate_spans(docs, window, bucket_excerpts).toDF(
        key_col, spans_col
    )
    docs_with_spans = docs.withColumn(key_col, document_key()).join(
        duplicate_spans, key_col, "left"
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans,
        "removed array<struct<start: long, end: long>>, kept_bytes binary",
    )
    return with_fields(
        docs_with_spans, remove_spans_udf(text_or_empty().cast("binary"), spans_col)
    ).drop(key_col, spans_col)


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_excerpts: int = BUCKET_EXCERPTS
) -> DataFrame:
    """Return the key `doc` and the sorted `spans` to remove for each affected document. Spans may overlap."""
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"a repeat must be at least {MIN_WINDOW_BYTES} bytes long")
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    # A hash collision on `tag` is harmless: the colliding documents just emit extra excerpts.
    texts = texts.select("doc.*", F.xxhash64("doc").alias("tag"), "text")
    bitmaps = materialized(
        _build_shared_run_bitmaps(texts, window, bucket_excerpts), "marks"
    )
    schema = f"{_SPAN_SCHEMA}, key long, lead long, excerpt binary"
    excerpts = _sort_deterministically(texts.join(bitmaps, "tag")).mapInArrow(
        partial(_extract_excerpts, window=window), schema
    )
    buckets = excerpts.repartition("key").sortWithinPartitions("key")
    spans = buckets.mapInArrow(partial(_settle, window=window), _SPAN_SCHEMA)
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    spans_by_doc = spans.groupBy("id", "variant").agg(sorted_spans.alias("spans"))
    return materialized(
        spans_by_doc.select(F.struct("id", "variant").alias("doc"), "spans"), "spans"
    )


def _build_shared_run_bitmaps(
    texts: DataFrame, window: int, bucket_excerpts: int
) -> DataFrame:
    """Return, per `tag`, a bitmap of runs with repeated anchors (`shared_runs`) and their hot keys (`common_keys`)."""
    schema = "key long, tag long, run long, load long"
    anchors = _sort_deterministically(
        repartition_small_input(texts.select("tag", "text"))
    ).mapInArrow(partial(_extract_anchors, window=window), schema)
    # An anchor's first row in a batch holds its full `load`. The rest are known repeats, so scatter them to avoid skew.
    partition_key = F.when(F.col("load") == 0, F.xxhash64("tag", "run")).otherwise(
        F.col("key")
    )
    anchor_counts = anchors.withColumn(
        "total", F.sum("load").over(Window.partitionBy(partition_key))
    )
    is_common = (F.col("total") > bucket_excerpts).alias("is_common")
    shared_anchors = materialized(
        anchor_counts.filter("load = 0 OR total > 1").select(
            "key", "tag", "run", is_common
        ),
        "anchors",
    )
    common_keys = (
        shared_anchors.filter("is_common")
        .select("key", F.col("key").alias("common_key"))
        .distinct()
    )
    flagged_anchors = skew_aware_join(
        shared_anchors, materialized(common_keys, "common"), ["key"]
    )
    bitmaps = flagged_anchors.groupBy(
        "tag", F.expr("run div 64").alias("word"), "common_key"
    ).agg(F.bit_or(F.expr("shiftleft(1L, int(run % 64))")).alias("bits"))
    return bitmaps.groupBy("tag").agg(
        F.collect_list(F.struct("word", "bits")).alias("shared_runs"),
        F.collect_set("common_key").alias("common_keys"),
    )


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort each partition so a retried task forms the same batches, since its output depends on how texts are batched."""
    return texts.sortWithinPartitions("tag")


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        all_runs = find_anchor_runs(data, offsets, window)
        _, run_numbers = enumerate_runs(np.bincount(all_runs.text))
        for run_slice in _batch_runs(all_runs, window):
            runs = all_runs.take(run_slice)
            columns = {
                "key": runs.key,
                "tag": batch["tag"].take(runs.text),
                "run": run_numbers[run_slice],
            }
            yield pa.record_batch(
                {**columns, "load": _compute_anchor_loads(runs, data, window)}
            )


def _batch_runs(runs: AnchorRuns, window: int) -> Iterator[slice]:
    """Split runs into bounded slices. Prose needs one per batch; a repeated character (one run per byte) needs many."""
    slice_size = 4 * _BATCH_BYTES // window + 1
    return (
        slice(start, start + slice_size)
        for start in range(0, len(runs.key), slice_size)
    )


def _compute_anchor_loads(
    runs: AnchorRuns, data: np.ndarray, window: int
) -> np.ndarray:
    """Assign each anchor's first run its distinct excerpt count, plus one if it has duplicates. Other runs get 0."""
    key_codes = pa.array(runs.key).dictionary_encode().indices.to_numpy()
    counts = np.bincount(key_codes)
    repeated_indices = np.flatnonzero(counts[key_codes] > 1)
    excerpt_codes = (
        _extract_run_bytes(runs.take(repeated_indices), data, window)
        .dictionary_encode()
        .indices.to_numpy()
    )
    loads = np.zeros(len(key_codes), np.int64)
    loads[_first_occurrence_indices(key_codes)] = np.minimum(
        counts,
        np.bincount(
            key_codes[repeated_indices[_first_occurrence_indices(excerpt_codes)]],
            minlength=len(counts),
        )
        + 1,
    )
    return loads


def _first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code's first occurrence. Codes must be numbered in order of first appearance."""
    return run_offsets(np.maximum.accumulate(codes))[:-1]


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the excerpts of shared runs. Duplicates within a batch are emitted as spans, without their bytes."""

    def combine_outputs(excerpts: pa.Table, spans: pa.Table) -> list[pa.RecordBatch]:
        keyed_spans = spans.append_column("key", spans["variant"])
        return pa.concat_tables(
            [keyed_spans, excerpts], promote_options="default"
        ).to_batches()

    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        shared_runs = _filter_runs_by_bitmap(
            find_anchor_runs(data, offsets, window), batch["shared_runs"]
        )
        for runs in map(shared_runs.take, _batch_runs(shared_runs, window)):
            starts = runs.start - offsets[runs.text]
            distinct_excerpts, spans = deduplicate_excerpts(
                _build_excerpt_table(batch, runs, starts, data, window)
            )
            is_common = pc.is_in(
                distinct_excerpts["key"], batch["common_keys"].flatten()
            )
            yield from combine_outputs(
                distinct_excerpts.filter(pc.invert(is_common)), spans
            )
            for common_excerpts in distinct_excerpts.filter(is_common).to_batches(
                _BATCH_BYTES // window**2 + 1
            ):
                yield from combine_outputs(
                    *deduplicate_excerpts(_explode_windows(common_excerpts, window))
                )


def _filter_runs_by_bitmap(runs: AnchorRuns, bitmaps: pa.ListArray) -> AnchorRuns:
    """Return the runs whose bits are set in their text's bitmap."""
    run_bounds = lengths_to_offsets(np.bincount(runs.text, minlength=len(bitmaps)))
    word_indices, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
    entry_indices, bit_positions = (
        np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .nonzero()
    )
    text_indices = enumerate_runs(bitmaps.value_lengths().to_numpy())[0][entry_indices]
    run_indices = (
        run_bounds[text_indices] + 64 * word_indices[entry_indices] + bit_positions
    )
    return runs.take(np.sort(run_indices[run_indices < run_bounds[text_indices + 1]]))


def _explode_windows(excerpts: pa.RecordBatch, window: int) -> pa.Table:
    """Explode excerpts into one row per window, keyed by a hash of the whole window."""
    data, offsets = flatten_bytes(excerpts["excerpt"])
    row_indices, window_offsets = enumerate_runs(np.diff(offsets) - window + 1)
    starts = offsets[row_indices] + window_offsets
    runs = AnchorRuns(
        row_indices,
        starts,
        np.ones_like(row_indices),
        np.zeros_like(row_indices),
        hash_strings(data, starts, window),
    )
    return _build_excerpt_table(
        excerpts,
        runs,
        excerpts["start"].to_numpy()[row_indices] + window_offsets,
        data,
        window,
    )


def _build_excerpt_table(
    texts: pa.RecordBatch,
    runs: AnchorRuns,
    starts: np.ndarray,
    data: np.ndarray,
    window: int,
) -> pa.Table:
    position_columns = {
        "id": texts["id"].take(runs.text),
        "variant": texts["variant"].take(runs.text),
        "start": starts,
    }
    return pa.table(
        {
            **position_columns,
            "key": runs.key,
            "lead": runs.lead,
            "excerpt": _extract_run_bytes(runs, data, window),
        }
    )


def _extract_run_bytes(runs: AnchorRuns, data: np.ndarray, window: int) -> pa.Array:
    lengths = (runs.windows + window - 1).astype(np.int32)
    max_length = lengths.max(initial=1)
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(max_length, np.uint8)]), max_length
    )[runs.start]
    return build_binary_array(
        rows[np.arange(max_length, dtype=np.int32) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )


def _settle(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Pass through the duplicate spans found before the shuffle, and sort the excerpts to find the rest."""
    sorter = BucketSorter(window)
    for batch in batches:
        yield batch.filter(batch["excerpt"].is_null()).select(
            [*POSITION_COLUMNS, "end"]
        )
        yield from sorter.add(batch.filter(batch["excerpt"].is_valid()))
    yield from sorter.finish()


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    text_indices, _ = enumerate_runs(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        offsets[text_indices] + field.to_numpy() for field in spans.flatten().flatten()
    )
    ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(text_indices) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    text_indices, starts, ends = (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )

    ranges = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )
    range_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_data = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    kept_bytes = build_binary_array(
        kept_data, offsets - lengths_to_offsets(ends - starts)[range_offsets]
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(range_offsets, ranges), kept_bytes],
        ["removed", "kept_bytes"],
    )
