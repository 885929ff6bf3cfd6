import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from eventweir.llm.inputs import PIECE_MODEL, tokenizer_file
from eventweir.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    collect_sorted_rows,
    sample,
    generate_random_strings,
)


def build_model_variant(
    rules=None, protected=(), suffix=False, byte_fallback=True, **settings
):
    """Return a serialized copy of the public model with the given normalization settings, reusing its vocabulary."""
    model = sentencepiece_model_pb2.ModelProto.FromString(
        Path(tokenizer_file(PIECE_MODEL)).read_bytes()
    )
    if rules:
        spec = SentencePieceNormalizer(**rules).serialized_normalizer_spec()
        settings["precompiled_charsmap"] = (
            sentencepiece_model_pb2.NormalizerSpec.FromString(spec).precompiled_charsmap
        )
    for name, value in settings.items():
        setattr(model.normalizer_spec, name, value)
    for symbol in protected:
        model.pieces.add(piece=symbol, type=model.SentencePiece.USER_DEFINED)
    model.trainer_spec.treat_whitespace_as_suffix, model.trainer_spec.byte_fallback = (
        suffix,
        byte_fallback,
    )
    if not byte_fallback:
        del model.pieces[3:259]
    return model.SerializeToString()


VARIANTS = {
    "as published": {},
    "squeezed spaces": {"remove_extra_whitespaces": True, "add_dummy_prefix": False},
    "compatibility forms": {
        "rules": {"rule_name": "nmt_nfkc_cf"},
        "remove_extra_whitespaces": True,
    },
    "overlapping rules": {
        "rules": {"norm_map": [("a", "xy"), ("ab", " z "), ("abs", ""), ("bs", "é")]}
    },
    "protected symbols": {
        "rules": {"rule_name": "nfkc"},
        "protected": ["Ａa", "Ａab"],
        "suffix": True,
    },
    "unknown pieces": {"byte_fallback": False},
}


@pytest.mark.parametrize("variant", VARIANTS)
def test_ids_and_byte_spans_match_sentencepiece_for_any_normalization(variant):
    model = build_model_variant(**VARIANTS[variant])
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *generate_random_strings(
            [*"aabs   \n\tＡﬁ①½ｶﾞé¨​\x01▁😀𝔘龘　", "The"], 3_000, 12
        ),
    ]
    ids, offsets, bounds = PieceCodec(model).encode(
        pa.array(texts), add_begin=False, add_end=False
    )
    reference_tokenizer = SentencePieceProcessor(model_proto=model)
    for row, text in enumerate(texts):
        row_offsets = offsets[bounds[row] + row : bounds[row + 1] + row + 1]
        expected = [
            (piece.id, piece.begin, piece.end)
            for piece in reference_tokenizer.encode_as_proto(text).pieces
        ]
        assert (
            list(zip(ids[bounds[row] : bounds[row + 1]], row_offsets, row_offsets[1:]))
            == expected
        ), text


def test_spans_cover_text_and_decoding_round_trips(cramped_spark):
    texts = [None, "", "Née  à 龘 😀\n", *generate_random_strings("ab é", 20)]
    model_path = tokenizer_file(PIECE_MODEL)
    docs_df = create_df(cramped_spark, enumerate(texts)).selectExpr(
        "*", "'x' AS ids", "1 AS decoded"
    )
    for row in decode_pieces(encode_pieces(docs_df, model_path), model_path).collect():
        text_bytes = (row.text or "").encode()
        spans = [
            text_bytes[start:end] for start, end in zip(row.offsets, row.offsets[1:])
        ]
        assert len(spans) == len(row.ids) == row.n_tokens and (
            row.ids[0],
            row.ids[-1],
        ) == (1, 2)
        assert (
            spans[0] == spans[-1] == b""
            and b"".join(spans) == row.decoded.encode() == text_bytes
        )


def test_null_ids_decode_to_empty_string(spark):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (array(1, NULL, 2)), (NULL), (array()) AS given(ids)"
    )
    assert (
        collect_sorted_rows(
            decode_pieces(ids_df, tokenizer_file(PIECE_MODEL)), "decoded"
        )
        == [("",)] * 3
    )
