"""Document-level text statistics as column expressions. Each takes at most O(n log n) time in the text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.llm.documents import WORD_PATTERN, let, extract_words

# Markup and formatting characters that are rare in prose.
SYMBOLS = "#*$%&|<>"

_REPEAT_NGRAM_SIZE = 3
_POSITION_BITS = 32


def word_chars(words: Column) -> Column:
    return F.length(F.concat_ws("", words)).cast("long")


def count_matching_chars(text: Column, char_class: str) -> Column:
    """Count the characters that match the regex character class `[char_class]`."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]++", "")).cast("long")


def non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(items, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).cast(
        "long"
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once, including its first occurrence.

    Trigrams are first sorted as longs that pack a hash in the high 32 bits and the position in the low 32 bits. Only
    those with a duplicate hash are sorted again by their text, which rules out collisions and makes the count exact.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [
            words[position + offset] if offset else words[position]
            for offset in range(_REPEAT_NGRAM_SIZE)
        ]

    def pack_hash_and_position(position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(position)), _POSITION_BITS).bitwiseOR(
            position.cast("long")
        )

    def to_ngram_struct(entry: Column) -> Column:
        position = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("words"),
            position.alias("position"),
        )

    def count_covered_words(positions: Column) -> Column:
        gaps = F.transform(
            positions, lambda position, index: F.get(positions, index + 1) - position
        )
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda total, gap: total + F.least(gap, F.lit(_REPEAT_NGRAM_SIZE)),
        )

    entries = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_NGRAM_SIZE), pack_hash_and_position
    )
    candidates = _filter_to_duplicate_keys(
        entries, lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    duplicates = _filter_to_duplicate_keys(
        F.transform(candidates, to_ngram_struct), lambda ngram: ngram["words"]
    )
    count = let(F.sort_array(duplicates["position"]), count_covered_words)
    return F.when(F.size(words) > _REPEAT_NGRAM_SIZE, count).otherwise(0).cast("long")


def text_statistics(text: Column) -> Column:
    """Return a struct of language-independent text statistics. All fields are 0 for an empty text."""

    def build_statistics(words: Column, lines: Column) -> Column:
        n_words = F.size(words)
        n_bytes = F.octet_length(text)
        statistics = {
            "n_words": n_words,
            "mean_word_chars": _safe_divide(word_chars(words), n_words),
            "mean_line_words": _safe_divide(n_words, F.size(lines)),
            "duplicate_word_share": _safe_divide(count_duplicates(words), n_words),
            "duplicate_line_share": _safe_divide(
                count_duplicates(lines), F.size(lines)
            ),
            "short_word_share": _safe_divide(
                F.size(F.filter(words, lambda word: F.octet_length(word) <= 3)), n_words
            ),
            "capital_share": _safe_divide(
                count_matching_chars(text, r"\p{Lu}"), n_bytes
            ),
            "digit_share": _safe_divide(count_matching_chars(text, "0-9"), n_bytes),
            "symbol_share": _safe_divide(count_matching_chars(text, SYMBOLS), n_bytes),
            "stops_per_word": _safe_divide(count_matching_chars(text, ".!?"), n_words),
        }
        return F.struct(
            *(value.cast("double").alias(name) for name, value in statistics.items())
        )

    return let(
        extract_words(text),
        lambda words: let(
            non_blank_lines(text), lambda lines: build_statistics(words, lines)
        ),
    )


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Sorting the items must also sort them by `key`."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return let(F.sort_array(items), filter_sorted)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return or_default(F.try_divide(numerator, denominator), 0.0)
