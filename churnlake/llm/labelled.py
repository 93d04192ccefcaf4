"""A bounded sample of labelled rows, chosen before any text is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1_000_000_000


def draw_labels(labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``labels`` (doc_id, ...), all of them if there are no more.

    A hash of doc_id decides, so the same documents are drawn every time.  The
    result is small enough to broadcast.
    """
    known = labels.where("doc_id is not null")
    share = int(min(1.0, rows / max(known.count(), 1)) * _PARTS)
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)) < share)
