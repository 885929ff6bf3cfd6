"""Topic wire format: a zero magic byte, a four-byte schema id and a flat record in Avro binary encoding.

Records contain only strings and longs. Built-in expressions handle both, so no Avro package is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from eventweir.functions.literals import let

# Ordered mapping of field name to type (STRING or BIGINT).
Fields = Mapping[str, str]

_HEADER_BYTES = 5


def encode_frame(fields: Fields, schema_id: int) -> str:
    """Serialize the columns in `fields` into a frame; null if any of them is null."""
    encoded = (
        (
            _encode_zigzag_varint(f"`{name}`")
            if data_type == "BIGINT"
            else f"{_encode_zigzag_varint(f'octet_length(`{name}`)')}, binary(`{name}`)"
        )
        for name, data_type in fields.items()
    )
    return f"concat({_encode_header(schema_id)}, {', '.join(encoded)})"


def header_error(frame: str, schema_id: int) -> str:
    """Validate the frame header against `schema_id` and return an error message, or null if it is valid."""
    return f"""CASE WHEN coalesce(octet_length({frame}), 0) < {_HEADER_BYTES} THEN 'no frame'
        WHEN substr({frame}, 1, 1) != X'00' THEN 'wrong magic byte'
        WHEN substr({frame}, 1, {_HEADER_BYTES}) != {_encode_header(schema_id)} THEN 'unknown schema id' END"""


def decode_frame(frame: str, fields: Fields) -> str:
    """Deserialize the record after the header into a struct; null if it is malformed or has trailing bytes."""
    record = ", ".join(f"'{name}', _field{n}.value" for n, name in enumerate(fields))
    decoded = f"IF(_field{len(fields) - 1}.next = octet_length({frame}) + 1, named_struct({record}), NULL)"
    for n, data_type in reversed(list(enumerate(fields.values()))):
        decoder = _decode_zigzag_varint if data_type == "BIGINT" else _decode_string
        decoded = let(
            f"_field{n}",
            decoder(frame, f"_field{n - 1}.next" if n else f"{_HEADER_BYTES + 1}"),
            decoded,
        )
    return decoded


def _encode_header(schema_id: int) -> str:
    return f"X'00{schema_id.to_bytes(4).hex()}'"


def _encode_zigzag_varint(value: str) -> str:
    """Encode a zigzag varint: sign in the lowest bit, then seven data bits and a high continuation bit per byte."""
    byte = "shiftrightunsigned(_bits, _shift) & 127 | IF(_shift + 7 < length(bin(_bits)), 128, 0)"
    hex_bytes = f"transform(sequence(0, length(bin(_bits)) - 1, 7), _shift -> lpad(hex({byte}), 2, '0'))"
    zigzag = f"shiftleft(bigint({value}), 1) ^ shiftright(bigint({value}), 63)"
    return let("_bits", zigzag, f"unhex(array_join({hex_bytes}, ''))")


def _decode_zigzag_varint(frame: str, place: str) -> str:
    """Decode the varint at byte position `place` into its `value` and the `next` field position; null if incomplete."""
    hex_bytes = (
        f"regexp_extract(hex(substr({frame}, {place}, 10)), '^(?:[89A-F].)*+[0-7].', 0)"
    )
    bits = """aggregate(sequence(0, int(length(_hex) / 2) - 1), 0L,
        (_sum, _n) -> _sum | shiftleft(bigint(conv(substr(_hex, 2 * _n + 1, 2), 16, 10)) & 127, 7 * _n))"""
    value = let("_bits", bits, "shiftrightunsigned(_bits, 1) ^ -(_bits & 1)")
    field = f"named_struct('value', {value}, 'next', {place} + int(length(_hex) / 2))"
    return let("_hex", hex_bytes, f"IF(_hex != '', {field}, NULL)")


def _decode_string(frame: str, place: str) -> str:
    field = "IF(is_valid_utf8(_text), named_struct('value', _text, 'next', _size.next + int(_size.value)), NULL)"
    text = let("_text", f"string(substr({frame}, _size.next, int(_size.value)))", field)
    in_bounds = (
        f"_size.value >= 0 AND _size.value <= octet_length({frame}) + 1 - _size.next"
    )
    return let(
        "_size", _decode_zigzag_varint(frame, place), f"IF({in_bounds}, {text}, NULL)"
    )
