"""Synthetic texts and DataFrames for the corpus tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.samples import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "sk ur vik th or fj ell hav ng is ald rn".split(),
    "south": "la mo ñi ca é pe ro si ti ón va lu".split(),
    "east": "ко жи на ве ш то ли мы ра де".split(),
}
# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    "score lang_pred kept doc id variant size hash count row key tag start end block slot shard spans words n_words "
    "removed epoch offset length bucket _key0 _rank0 _size0 _fields0 _language0 _statistics0 _spans0 a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def prose(seed: object, words: int = 120, language: str = "north") -> str:
    """Generate deterministic text in a synthetic language, with a few sentences per line."""
    rng = random.Random(f"{seed}/{language}")
    generated_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0]
        for word in generated_words
    ).strip()


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced by new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def documents(rows: list) -> DataFrame:
    """Build a documents DataFrame from texts (IDs start at 0) or tuples with optional `lang` and `source`."""
    tuples = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    return frame(
        DOCUMENTS_SCHEMA, [(*row, *("north", "web")[len(row) - 2 :]) for row in tuples]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("own") for name in CLASHING_NAMES}
    return df.withColumns(extra_columns | {"notes": F.create_map(F.lit("k"), F.lit(1))})
