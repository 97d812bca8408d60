"""Deterministic ids computed inside the JVM: name-based UUIDs (version 5) and SHA-256.

A UUIDv5 is the SHA-1 of namespace bytes followed by the UTF-8 name; the first 16
bytes are kept, the version nibble is set to 5 and the variant bits to 10xx. Equal
names give equal ids, so reruns and retried micro-batches produce the same ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace of event ids (order_item, review_created, review_analyzed, metric_updated).
EVENT_NAMESPACE = "0b3e6a52-2f7a-4c9b-9b1e-2a1d3c4f5e6a"
# Namespace of review-vector point ids (name = bare review_id).
VECTOR_NAMESPACE = "7b3e6a52-2f7a-4c9b-9b1e-2a1d3c4f5e6a"


def uuid5(name: Column, namespace: str = EVENT_NAMESPACE) -> Column:
    ns_hex = uuid.UUID(namespace).hex
    digest = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(name, "UTF-8")))
    variant = F.element_at(
        F.array(*[F.lit(x) for x in "89ab"]),
        (F.pmod(F.conv(F.substring(digest, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1),
    )
    return F.concat(
        F.substring(digest, 1, 8), F.lit("-"),
        F.substring(digest, 9, 4), F.lit("-"),
        F.lit("5"), F.substring(digest, 14, 3), F.lit("-"),
        variant, F.substring(digest, 18, 3), F.lit("-"),
        F.substring(digest, 21, 12),
    )


def event_id(event_type: str | Column, natural_id: Column) -> Column:
    et = F.lit(event_type) if isinstance(event_type, str) else event_type
    return uuid5(F.concat(et, F.lit(":"), natural_id), EVENT_NAMESPACE)


def vector_id(review_id: Column) -> Column:
    return uuid5(review_id, VECTOR_NAMESPACE)


def sha256_hex(c: Column) -> Column:
    """Lower-case SHA-256 hex of the UTF-8 bytes of a string."""
    return F.sha2(F.encode(c, "UTF-8"), 256)
