import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from eventweir.llm.arrays import to_byte_buffers
from eventweir.llm.fragments import FragmentEncoder, flatten_token_ids
from eventweir.llm.inputs import BYTE_TOKENIZER, tokenizer_file
from eventweir.llm.plane_format import Layout, PlaneReader, PlaneWriter
from eventweir.llm.task_files import AtomicFile
from eventweir.llm.text_encoder import TextEncoder
from eventweir.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    create_df,
    sort_rows,
    generate_prose,
    sample,
    generate_random_strings,
)


def encode_with_reference_tokenizer(texts, name=BYTE_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def write_planes(output_dir, ids, layout):
    with AtomicFile(str(output_dir)) as file:
        writer = PlaneWriter(file, layout, level=1)
        for batch in np.array_split(ids, 7):
            writer.add(pa.array([1]), batch, np.array([len(batch)]))
        writer.finish()
        return (output_dir / file.publish(f"{file.checksum}.planes")).read_bytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_documents_round_trip_across_multiple_files(
    spark, tmp_path, plane_bits
):
    rows = make_edge_case_documents()
    tokenizer = tokenizer_file(BYTE_TOKENIZER)
    docs_df = create_df(spark, rows).selectExpr("*", "1 AS start", "2 AS ids")
    manifest_df = write_token_store(
        docs_df,
        str(tmp_path),
        tokenizer,
        70_000,
        plane_bits,
        1_001,
        file_text_bytes=400_000,
    )
    stored = (
        read_token_store(spark, str(tmp_path)).orderBy("start").toArrow().to_pydict()
    )
    assert manifest_df.count() > 1
    assert stored["doc_id"] == [*sorted(doc_id for doc_id, _ in rows[:-1]), None]
    assert stored["start"] == [sum(stored["n_tokens"][:n]) for n in range(len(rows))]
    expected = (
        (doc_id, [*ids, 70_000])
        for (doc_id, _), ids in zip(
            rows, encode_with_reference_tokenizer(text for _, text in rows)
        )
    )
    assert sort_rows(zip(stored["doc_id"], stored["ids"])) == sort_rows(expected)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs_df, str(tmp_path), tokenizer, 0)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_fragment_encoding_matches_reference_tokenizer(name):
    alphabet = [
        *"as  \n\n\t\r.,'|7é😀\x1c\x7f \u0085   　…",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = [*EDGE_CASE_TEXTS[1:], *generate_random_strings(alphabet, 20_000, 12)]
    ids, offsets = TextEncoder(Path(tokenizer_file(name)).read_bytes())(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == encode_with_reference_tokenizer(texts, name)


def test_full_fragment_cache_does_not_change_results():
    encoder = FragmentEncoder(
        lambda fragments: flatten_token_ids(fragments.to_pylist()), remembered_bytes=300
    )
    for seed in range(9):
        data, byte_offsets = to_byte_buffers(
            pa.array([generate_prose(seed, 60), "", generate_prose(seed + 1, 9)])
        )
        ids, token_offsets = encoder(data, byte_offsets, data == ord(" "))
        assert (ids.tolist(), token_offsets.tolist()) == (
            data.tolist(),
            byte_offsets.tolist(),
        )


@pytest.mark.parametrize(
    "layout", [Layout(100, 17, 1), Layout(333, 17, 8), Layout(5_000, 31, 8)]
)
def test_chunk_index_supports_arbitrary_range_reads(tmp_path, layout):
    ids = np.random.default_rng(0).integers(0, 2**layout.id_bits, 1_000, np.int32)
    reader = PlaneReader(pa.BufferReader(write_planes(tmp_path, ids, layout)))
    for start, stop in [
        (0, 1_000),
        (0, 0),
        (99, 101),
        (333, 666),
        (999, 1_000),
        (1_000, 1_000),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_write_is_idempotent_and_corruption_is_detected(tmp_path):
    ids = np.arange(1_000, dtype=np.int32)
    layout = Layout(500, 16, 8)
    data = write_planes(tmp_path, ids, layout)
    assert (
        write_planes(tmp_path, ids, layout) == data
        and len(list(tmp_path.iterdir())) == 1
    )
    # These copies are deliberately corrupted for the test.
    with pytest.raises(ValueError, match="not a whole file"):
        PlaneReader(pa.BufferReader(data[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(data[:40] + b"\xff" + data[41:])).read(0, 10)
