"""Rows that pass through pandas with their ids intact."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_with_exact_ids(
    rows: DataFrame, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], id_name: str, schema: str
) -> DataFrame:
    """``rows.mapInPandas`` with the 64-bit id ``id_name``, which ``work`` gets and returns as text, or null.

    Beside a null id pandas turns a column of numbers into floats, which are not
    exact above 2**53.  ``schema`` has the columns that ``work`` returns after the id.
    """
    as_text = rows.withColumn(id_name, F.col(id_name).cast("string"))
    return as_text.mapInPandas(work, f"{id_name} string, {schema}").withColumn(id_name, F.col(id_name).cast("long"))
