"""Column expressions for labelling rows by the conditions they match."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an ordered array of labels whose condition is true. Labels can't contain commas."""
    # Filtering an array would require a higher-order function, which has no codegen support.
    joined = F.concat_ws(
        ",", *[F.when(cond, label) for label, cond in conditions.items()]
    )
    return F.coalesce(F.split(F.nullif(joined, F.lit("")), ","), F.array())
