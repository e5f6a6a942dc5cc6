"""Run parameters and the shared work area."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RunContext:
    """Everything a run stamps on its output. Operators never read the clock themselves."""

    run_ts: datetime = field(default_factory=lambda: datetime.now().replace(microsecond=0))
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    user: str = "batch_user"
    job_name: str = "shopsieve"

    def fmt(self, pattern: str) -> str:
        """Render the run time with a strftime pattern."""
        return self.run_ts.strftime(pattern)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory (``spark.checkpoint.dir``).

    Jobs that cut lineage or stage intermediate tables write here, never to a
    machine-local temporary folder. The setting must be present.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    base = base.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base, "shopsieve", *parts])
