"""Deterministic key partitioning: hash tokens, percentage splits and a consistent hash ring.

Tokens are derived from MD5 so that clients in any language route a key the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from eventweir.functions.literals import constant, count_below

TOKEN_RANGE = 2**32
VIRTUAL_NODES_PER_SHARD = 64


def token(text: str) -> str:
    """Return the first 32 bits of the MD5 hash of `text` as an unsigned integer."""
    return f"CAST(conv(left(md5({text}), 8), 16, 10) AS BIGINT)"


def is_in_sample(key_token: str, percent: int | str) -> str:
    """Check whether a token is in the lowest `percent` of the range. Sampled keys stay sampled as `percent` grows."""
    return f"100 * {key_token} < {percent} * {TOKEN_RANGE}"


def ring_shard(
    key_token: str,
    shards: Iterable[int],
    vnodes_per_shard: int = VIRTUAL_NODES_PER_SHARD,
) -> str:
    """Return the shard that owns the first virtual node at or after a token, wrapping around the ring."""
    ring = sorted(
        (
            int(
                hashlib.md5(
                    f"{shard}:{vnode}".encode(), usedforsecurity=False
                ).hexdigest()[:8],
                16,
            ),
            shard,
        )
        for shard in shards
        for vnode in range(vnodes_per_shard)
    )
    if not ring:
        raise ValueError("a ring needs at least one shard")
    vnode_tokens, owners = zip(*ring)
    return f"{constant([*owners, owners[0]], 'array<int>')}[{count_below(key_token, vnode_tokens, 'bigint')}]"
