"""Claim-check pattern: store large payloads separately and keep only a reference in the event."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventweir.operators.relational import union_by_name
from eventweir.operators.skew import attach

LARGE_PAYLOAD_BYTES = 100 * 1024
# Limit row group size: Spark reads thousands of rows per batch, which would be gigabytes for blobs.
BLOB_WRITE_OPTIONS = {"parquet.block.row.count.limit": "100"}

# Blobs are content-addressed, so a payload shared by many events is stored once.
_BLOB_URL = "concat('blob:sha256:', sha2(payload, 256))"


def split_payloads(
    events: DataFrame, threshold_bytes: int = LARGE_PAYLOAD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the events with `size_bytes` and either `inline_payload` or `blob_url`, and the referenced blobs."""
    is_large = f"octet_length(payload) >= {threshold_bytes}"
    events_with_refs = events.selectExpr(
        "* EXCEPT (payload)",
        "bigint(octet_length(payload)) AS size_bytes",
        f"IF({is_large}, NULL, payload) AS inline_payload",
        f"IF({is_large}, {_BLOB_URL}, NULL) AS blob_url",
    )
    return (
        events_with_refs,
        events.where(is_large)
        .selectExpr(f"{_BLOB_URL} AS blob_url", "payload")
        .distinct(),
    )


def restore_payloads(events: DataFrame, blobs: DataFrame) -> DataFrame:
    """Restore each event's `payload`. Only events with a `blob_url` are joined; a missing blob raises an error."""
    inline = events.where("blob_url IS NULL").selectExpr(
        "*", "inline_payload AS payload"
    )
    restored = attach(
        events.where("blob_url IS NOT NULL"), blobs.hint("merge"), ["blob_url"]
    ).selectExpr(
        *events.columns,
        "coalesce(payload, raise_error(concat('no blob at ', blob_url))) AS payload",
    )
    return union_by_name([inline, restored])
