"""Encoding many texts with the `tokenizers` library inside a task."""

from __future__ import annotations

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventweir.llm.arrays import byte_lookup_table, to_byte_buffers, lengths_to_offsets
from eventweir.llm.fragments import Encoded, FragmentEncoder, flatten_token_ids

# The bytes that stand before the last one in the UTF-8 forms of white space beyond ASCII.
_UNICODE_SPACE_PENULTIMATE_BYTES = byte_lookup_table(b"\xc2\x9a\x80\x81")


class TextEncoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)` for whole texts.

    Plain byte-level BPE never merges across the ends of words, so its texts are cut there and each
    distinct fragment is encoded once. Other tokenizers, and texts that hold an added token, go whole.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = {
            number: token.content
            for number, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._fragments = (
            FragmentEncoder(self._encode_words)
            if _is_plain_byte_level(json.loads(definition))
            else None
        )
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._widths = np.zeros(self.highest_id + 1, np.int64)
        self._widths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._widths[list(self._added)] = [
            len(content.encode()) for content in self._added.values()
        ]

    def __call__(self, texts: pa.Array) -> Encoded:
        if self._fragments is None:
            return flatten_token_ids(
                [
                    self._tokenizer.encode(text, add_special_tokens=False).ids
                    for text in texts.to_pylist()
                ]
            )
        data, offsets = to_byte_buffers(texts)
        may_cut = _word_boundaries(data)
        for content in self._added.values():
            holds_it = pc.match_substring_regex(texts, f"\\Q{content}\\E").to_numpy(
                zero_copy_only=False
            )
            for row in np.flatnonzero(holds_it):
                may_cut[offsets[row] : offsets[row + 1]] = False
        return self._fragments(data, offsets, may_cut)

    def _encode_words(self, fragments: pa.Array) -> Encoded:
        """Encode fragments in one call. The bytes that the tokens stand for tell where each one's ids end."""
        words = fragments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        [encoding] = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        return ids, np.searchsorted(
            lengths_to_offsets(self._widths[ids]), to_byte_buffers(fragments)[1]
        )


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        [splitter.get(key) for key in ("type", "add_prefix_space", "use_regex")]
        == ["ByteLevel", False, True]
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in definition["added_tokens"]
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Bytes before which the byte-level split pattern always splits, whatever the rest of the text is.

    Those are white space after something else, a comma or full stop after a letter, and whatever
    follows a lone line feed.
    """
    is_visible = data > ord(" ")
    ends_visible = is_visible.copy()
    beyond_ascii = np.flatnonzero(data[1:] >= 128)
    ends_visible[
        beyond_ascii[_UNICODE_SPACE_PENULTIMATE_BYTES[data[beyond_ascii]]] + 1
    ] = False
    is_line_feed = data == ord("\n")
    is_letter = (data | 32) - np.uint8(ord("a")) < len(string.ascii_lowercase)
    splits = np.zeros(len(data), bool)
    splits[1:] = ends_visible[:-1] & (is_line_feed | (data == ord(" ")))[1:]
    splits[1:] |= is_letter[:-1] & ((data == ord(",")) | (data == ord(".")))[1:]
    splits[2:] |= ends_visible[:-2] & is_line_feed[1:-1] & is_letter[2:]
    return splits
