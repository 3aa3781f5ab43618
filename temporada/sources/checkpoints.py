"""Cutting a plan in two: results kept in the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now and read back from the checkpoint folder by whatever follows.

    The files survive lost executors. The folder is the one the session names
    in ``spark.checkpoint.dir``; only a local session without that setting
    gets a temporary one.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        named = context.getConf().get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="temporada-"))
    return df.checkpoint()
