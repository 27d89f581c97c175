"""Writing an intermediate result once, to the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import checkpoint_root, fresh_folder


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from shared storage from then on.

    Later jobs neither repeat the work above it nor lose it with an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a Parquet table of its own and read back from it.

    Takes less room than ``settled`` for wide rows.  The table stays in the
    checkpoint folder, since the result may be read long after this run.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
