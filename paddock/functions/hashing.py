"""Row digests for change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(cols: Sequence[str]) -> Column:
    """SHA-256 over the named columns, written as one JSON object with its nulls.

    JSON quotes text and escapes quotes inside it, so values of neighbouring
    columns can't run into each other and equal digests mean equal values.
    """
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)
