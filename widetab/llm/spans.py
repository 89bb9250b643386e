"""Spans in texts as columns: arrays of (kind, start, end)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """A count for each of ``kinds``, the SHA-256 of their joined spans, and all spans joined."""

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    own = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return [*map(count, kinds), F.sha2(joined(own), 256).alias("base_sha256"), joined(spans).alias("spans")]
