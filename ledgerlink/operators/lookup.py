"""Dictionary lookups.

The code dictionary holds labels for many entity types; a job takes one domain
slice and joins on the code. Slices are not hinted for broadcast: Spark broadcasts
a slice when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(at planning, and from runtime sizes under adaptive execution) and shuffles it
otherwise, so a dictionary that grows is never forced into every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_domain(code_lookup: DataFrame, domain: str, code: str = "code", label: str = "label") -> DataFrame:
    """The ``(code, label)`` rows of one dictionary domain, repeats kept."""
    return code_lookup.where(F.col("tdesc_name") == domain).select(
        F.col("code").alias(code), F.col("label").alias(label)
    )
