"""Tokenize documents and split long ones into pieces that fit in a sequence."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from runledger.llm.arrays import (
    build_binary_array,
    split_batches_by_size,
    enumerate_runs,
    flatten_bytes,
    lengths_to_offsets,
)
from runledger.llm.documents import repartition_small_input, text_or_empty

# Token ids are serialized to binary columns as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_BATCH_BYTES = 8 << 20
_CACHE_BYTES, _CACHE_ENTRY_BYTES = 128 << 20, 130

# Latin or Cyrillic letters with an optional leading space, which a byte-level pre-tokenizer passes to BPE unsplit.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")
# Byte-level tokenizers map bytes that are whitespace or non-printable in Latin-1 to code points starting at 256.
_BYTE_NAMES = {byte: byte for byte in range(256)}
_BYTE_NAMES |= {
    byte: 256 + rank
    for rank, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Return one row per piece: `doc_id`, zero-based `piece`, `start` offset in the document, `length` and binary `ids`.

    `eos_token_id` is appended to every document, so a null or empty text has one token. Only documents longer than
    `max_tokens` are split: the first piece holds the remainder and the rest are full length. Duplicate rows produce
    duplicate pieces. `tokenizer_file` is read on the driver and broadcast to the executors.
    """
    if max_tokens < 1:
        raise ValueError("a piece must have room for a token")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordCachingEncoder(Tokenizer.from_str(tokenizer_json.value))
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                max_tokens,
            )

    texts = repartition_small_input(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class WordCachingEncoder:
    """Tokenizer wrapper that produces the same token ids but caches the encoding of each distinct word.

    A byte-level token never spans the boundary from a visible character to whitespace, so texts can be split there
    and each part encoded independently. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._cuts_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(map(_is_self_contained, added_tokens))
        )
        self._tokenizer = tokenizer
        self._merge_bytes = tokenizer.model.tokenize
        self._cache, self._cached_bytes = {}, 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        return [
            ids or self._learn(word)
            for word, ids in zip(words, map(self._cache.get, words), strict=True)
        ]

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._cuts_words and _PLAIN_WORD_PATTERN.fullmatch(text):
            ids = [
                token.id
                for token in self._merge_bytes(
                    word.decode("latin-1").translate(_BYTE_NAMES)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self._cache[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        self._cached_bytes += len(word) + len(packed) + _CACHE_ENTRY_BYTES
        return packed


def _is_self_contained(token: AddedToken) -> bool:
    """Return whether an added token matches regardless of context, is never split, and is not a plain word."""
    is_context_sensitive = token.lstrip or token.rstrip or token.single_word
    return not (
        is_context_sensitive
        or re.search(r"[\s.,]", token.content)
        or _PLAIN_WORD_PATTERN.fullmatch(token.content)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of each period or comma after an ASCII letter, and each space or newline after a visible character.

    In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    tail = data[3:]
    spaces = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n"))) + 3
    prev1 = data[spaces - 1]
    prev2 = data[spaces - 2]
    prev3 = data[spaces - 3]
    is_boundary[spaces] = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    punctuation = np.flatnonzero((tail == ord(".")) | (tail == ord(","))) + 3
    prev_lower = data[punctuation - 1] | 0x20
    is_boundary[punctuation] = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    return is_boundary


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    doc_indices, piece_indices = enumerate_runs(-(-lengths // max_tokens))
    ends = (lengths[doc_indices] - 1) % max_tokens + 1 + piece_indices * max_tokens
    starts = (ends - max_tokens).clip(0)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
    }
    return pa.record_batch(
        {
            **columns,
            "length": ends - starts,
            "ids": build_binary_array(ids, lengths_to_offsets(ends - starts)),
        }
    )
