"""Where jobs write their tables: below the cluster's shared checkpoint folder.

Jobs that store intermediate or final tables put them in a fresh folder
under ``spark.checkpoint.dir``. That folder is shared by every executor, so
a lost executor never takes a written table with it. Writing a table also
cuts the lineage that a retry would otherwise recompute. On a cluster the
setting must be present. In local mode an unset setting is replaced by a
new temporary folder, as in tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ..session import ensure_checkpoint_dir


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (see :func:`wickline.session.ensure_checkpoint_dir`)."""
    return ensure_checkpoint_dir(spark)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/wickline/{name}-{uuid.uuid4().hex[:12]}"


def use_utc(spark: SparkSession) -> None:
    """Candle times are UTC: dates, months and stamps are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def stage(df, name: str):
    """Write ``df`` as a Parquet table in a fresh folder and return the table read back.

    Used where several branches of a plan read the same expensive result
    (such as distinct candles): they then scan the written columns they
    need instead of each recomputing the result and its shuffle. The
    written table also cuts the lineage that a retry after a lost executor
    would otherwise recompute.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
