"""Job result type and metrics logging."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger("shelfloom")


@dataclass(frozen=True)
class JobResult:
    """A job's main output, read back from storage, and the run's summary metrics."""

    rows: DataFrame
    counts: dict[str, int]


def finish_job(job: str, rows: DataFrame, **counts: int) -> JobResult:
    """Log a job's metrics and return them with its output."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={count}" for name, count in counts.items())
    )
    return JobResult(rows, counts)
