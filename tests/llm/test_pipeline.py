"""Test each pipeline stage on a synthetic corpus with known expected output."""

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from runledger.llm.packing.best_fit import assemble_sequences
from runledger.llm.reports import END_OF_DOCUMENT_ID, TOKENIZER_NAME
from runledger.workspace import materialized
from tests.llm.samples import (
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean = [
        (n, prose(n, 100, lang), lang, "a" if n < 4 else "b")
        for n, lang in enumerate(["north", "east"] * 20)
    ]
    edge_cases = [
        (None, prose("no id"), None, None),
        (41, prose("long", 20_000), "north", "b"),
    ]
    invalid_rows = [
        (50, None, "north", "a"),
        (51, "", None, None),
        (52, "1 2 3", "east", "b"),
    ]
    exact_duplicates = [clean[4], (60, clean[5][1].replace(" ", "", 1), "east", "b")]
    near_duplicates = [(70, replace_random_words(clean[6][1], 1, 0), "north", "b")]
    docs_df = input_df = with_clashing_columns(
        documents(
            [*clean, *edge_cases, *invalid_rows, *exact_duplicates, *near_duplicates]
        )
    )

    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialized(stage(spark, docs_df, "unused"), name)
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in docs_df.collect() if row.asDict().get("piece", 0) == 0
        )

    assert id_counts_by_stage["language_id"] == Counter(
        row[0] for row in [*clean, *edge_cases, *exact_duplicates, *near_duplicates]
    )
    assert id_counts_by_stage["exact_dedup"] == Counter(
        row[0] for row in [*clean, *edge_cases, *near_duplicates]
    )
    assert id_counts_by_stage["near_dedup"] == Counter(
        row[0] for row in [*clean, *edge_cases]
    )
    mixed_counts = id_counts_by_stage["source_mixing"]
    assert {doc_id for doc_id, count in mixed_counts.items() if count == 3} == {
        None,
        0,
        1,
        2,
        3,
    }
    assert (
        set(mixed_counts) <= set(id_counts_by_stage["near_dedup"])
        and id_counts_by_stage["best_fit_packing"] == mixed_counts
    )


def test_final_stage_outputs_training_sequence_tokens(spark):
    texts = [prose(seed, 200) for seed in range(10)]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    sequences = assemble_sequences(
        corpus_pipeline.pack_sequences(spark, documents(texts), "unused")
    ).collect()
    actual = [
        (doc_id, ids.tolist())
        for row in sequences
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    ]
    expected = (
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT_ID]
        for text in texts
    )
    assert len(sequences) > 1 and sorted(actual) == list(enumerate(expected))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
