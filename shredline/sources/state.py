"""Gate state: loading checkpoints, starting empty when none exist yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SCHEMA = "entity_name string, last_timestamp timestamp"


def load_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Checkpoints stored at ``path``; an empty typed table when the path does not exist.
    Nothing is collected: the table stays distributed and is joined by entity."""
    try:
        return spark.read.schema(CHECKPOINT_SCHEMA).parquet(path).select("entity_name", "last_timestamp")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], CHECKPOINT_SCHEMA)
        raise
