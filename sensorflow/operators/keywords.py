"""Grouping document lines by the keywords they contain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyword_group(documents: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """One row per (keyword, doc_id, line_no) whose line contains the keyword.

    Lines are the text split at '\\n', numbered from 1; matching is an exact,
    case-sensitive substring test.  Every document is split inside its own task
    and each line is tested against the (small, literal) keyword array, so no
    shuffle is needed until the caller groups the rows by keyword.
    """
    words = F.array(*[F.lit(k) for k in keywords])
    lines = documents.select("doc_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("_pos", "line"))
    return lines.select(
        F.explode(F.filter(words, lambda w: F.instr(F.col("line"), w) > 0)).alias("keyword"),
        "doc_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "line",
    )
