"""Run query text over DataFrames with bound, typed parameters.

Tables are passed as DataFrames and referenced in the text as ``{name}``;
parameters are referenced as ``:name`` and travel as literals, so a value is
never read as query text.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, DataFrame] | None = None,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """``spark.sql`` with DataFrame arguments and named parameter markers."""
    return spark.sql(text, args=dict(params or {}), **dict(tables or {}))
