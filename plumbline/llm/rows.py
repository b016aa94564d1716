"""Surrogate row keys for documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64

from plumbline.llm.texts import utf8_bytes

ROW_KEY_COLUMNS = ["key_high", "key_low"]
# A salt that differs even for identical rows. It is stable across task retries when reading a materialized table.
ROW_ID_EXPR = "monotonically_increasing_id()"


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Build ``ROW_KEY_COLUMNS``: a non-null 128-bit hash key shared only by rows with the same id and text."""
    return [
        xxhash64(id_col).alias(ROW_KEY_COLUMNS[0]),
        xxhash64(utf8_bytes(text_col)).alias(ROW_KEY_COLUMNS[1]),
    ]
