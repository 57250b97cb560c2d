"""Test tokenization against the reference tokenizer, best-fit placement against a linear search, and packing round trips."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runledger.llm.packing.best_fit import OpenBins, assemble_sequences, pack_pieces
from runledger.llm.packing.tokens import (
    TOKEN_DTYPE,
    WordCachingEncoder,
    tokenize_pieces,
)
from runledger.llm.reports import TOKENIZER_NAME, packed_pieces, read_corpus
from tests.compare import sorted_rows
from tests.llm.samples import documents, prose, with_clashing_columns
from tests.samples import frame


def tokenizer_file(name=TOKENIZER_NAME):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def tokenize_and_chunk(tokenizer, text, max_tokens):
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], TOKEN_DTYPE
    )
    return np.split(
        ids, range(len(ids) % max_tokens or max_tokens, len(ids), max_tokens)
    )


def sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for sequence_id, offset, length in sorted(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(0)
    parts = [
        *"  \n\n\t\r\x1c\x85\xa0  　'.,!|<>7é©語😀\0",
        "the",
        "'s",
        "'ll",
        "ab",
        "<|endoftext|>",
    ]
    texts = [
        "",
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)),
        "",
    ]
    encoder = WordCachingEncoder(tokenizer)
    for batch in (texts[:1], texts[:1500], texts[1000:]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_places_piece_in_best_fit_bin(case):
    capacity, lengths = case
    bins, bin_loads = OpenBins(capacity), Counter()
    for length in lengths:
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        bin_id, offset = bins.place(length)
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += length


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_empty_or_oversized_piece(length):
    with pytest.raises(ValueError):
        OpenBins(10).place(length)


def test_packs_longest_pieces_first(spark):
    packed_rows = pack_pieces(
        frame("length int", [(length,) for length in (3, 3, 3, 7, 7, 7)]), 10
    ).collect()
    assert sequence_lengths(packed_rows) == [10, 10, 10] and {
        row.length for row in packed_rows if row.offset == 0
    } == {7}


def test_token_ids_of_single_group_are_balanced_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [
        (n, n % 64 + 1, np.full(n % 64 + 1, n, TOKEN_DTYPE).tobytes())
        for n in range(2000)
    ]
    pieces_df = frame("doc_id long, length long, ids binary", rows)
    packed_rows = (
        pack_pieces(pieces_df, 64).withColumn("task", F.spark_partition_id()).collect()
    )
    assert (
        sorted(row[:3] for row in packed_rows) == rows
        and max(sequence_lengths(packed_rows)) == 64
    )
    assert max(Counter(row.task for row in packed_rows).values()) < len(rows) / 6


def test_pieces_with_colliding_hashes_get_correctly_sized_slots(spark):
    # Hashing skips nulls, so these rows all have the same hash.
    rows = [(3, 7, None), (None, 3, 7)] * 5
    packed_rows = pack_pieces(
        frame("before int, length int, after int", rows), 10
    ).collect()
    assert (
        Counter(row[:3] for row in packed_rows) == Counter(rows)
        and sequence_lengths(packed_rows) == [10] * 5
    )


def test_packing_round_trips_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = [(i, prose(i, i)) for i in range(60)]
    rows += [
        (None, None),
        (70, " a" * 63),
        (71, " a" * 64),
        (72, prose(1, 20_000)),
        *[(73, "again")] * 700,
    ]
    pieces_df = tokenize_pieces(
        with_clashing_columns(documents(rows)), tokenizer_file(), 64, 0
    )
    packed_df = pack_pieces(pieces_df, 64, group_pieces=300)
    actual = Counter(
        (doc_id, ids.tobytes())
        for row in assemble_sequences(packed_df).collect()
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, TOKEN_DTYPE), row.offsets[1:])
        )
    )
    assert actual == Counter(
        (doc_id, ids.tobytes())
        for doc_id, text in rows
        for ids in tokenize_and_chunk(tokenizer, text, 64)
    )
    assert max(sequence_lengths(packed_df.collect())) == 64
    assert sorted_rows(
        pack_pieces(pieces_df.repartition(3), 64, group_pieces=300)
    ) == sorted_rows(packed_df)


def test_report_lists_all_pieces_with_high_packing_efficiency(spark, typical_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    packed_rows = packed_pieces(spark, typical_dir).collect()
    expected = []
    for doc in read_corpus(spark, typical_dir).collect():
        pieces = tokenize_and_chunk(tokenizer, doc.text, 2048)
        for index, ids in enumerate(pieces):
            expected.append(
                (
                    doc.doc_id,
                    index,
                    sum(map(len, pieces[:index])),
                    len(ids),
                    zlib.crc32(ids),
                )
            )
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) == 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)


def test_empty_input_produces_no_packed_pieces(spark):
    assert pack_pieces(
        tokenize_pieces(documents([]), tokenizer_file(), 64, 0), 64
    ).isEmpty()
