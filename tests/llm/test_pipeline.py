import inspect

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from eventweir.llm.inputs import PIECE_MODEL, tokenizer_file
from eventweir.sources.scratch import materialize
from tests.llm.corpus import (
    make_edge_case_documents,
    create_df,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The low-quality text and the credential are synthetic.
    clean_docs = {n: generate_prose(n, 200) for n in range(40)}
    low_quality_docs = {
        n: generate_prose(n, 200).replace(" ", "### ") for n in range(40, 60)
    }
    injected_docs = {
        60: clean_docs[1],
        61: clean_docs[2] + " and so on",
        62: f"{generate_prose(62, 200)} {generate_prose(99, 20)}",
        63: generate_prose(63, 200) + ' password = "hunter22" was it',
    }
    labels = [(n, int(n in clean_docs)) for n in range(0, 60, 2)]
    documents = (clean_docs | low_quality_docs | injected_docs).items()
    corpus_dir = write_corpus(
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[(0, generate_prose(99, 20))],
    )
    result = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "text", "ids"
    )
    reference_tokenizer = SentencePieceProcessor(
        tokenizer_file(PIECE_MODEL), add_bos=True, add_eos=True
    )
    expected = clean_docs | {63: injected_docs[63].replace("hunter22", "[REDACTED]")}
    assert result == sort_rows(
        (doc_id, text, reference_tokenizer.encode(text))
        for doc_id, text in expected.items()
    )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    # The credential is synthetic.
    rows = make_edge_case_documents("token=hunter22")
    corpus_dir = write_corpus(tmp_path)
    extra_columns = [
        f"'{name}' AS {name}"
        for name in ("score", "predicted", "contaminated", "secrets", "original", "_0")
    ]
    docs_df = create_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", *extra_columns
    )
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
    expected = {
        (doc_id, text and text.replace("hunter22", "[REDACTED]"))
        for doc_id, text in rows
    }
    assert collect_sorted_rows(docs_df, "doc_id", "text") == sort_rows(expected)
    assert (
        docs_df.where(
            "NOT n_chars <=> length(text) OR score != 'score' OR secrets != 'secrets'"
        ).count()
        == 0
    )
