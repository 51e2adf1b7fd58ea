"""Inject a failure into one of a job's table writes."""

import re
from contextlib import contextmanager

import pytest

from shelfloom.sources import tables


@contextmanager
def stopped_at(path_pattern: str, finished: bool = False):
    """Fail the first table write whose path matches `path_pattern` and assert that the block raises.

    The data files are written before the failure. The _SUCCESS marker is written only if `finished` is true.
    """
    original_write = tables.write_measured

    def write_then_fail(df, path, **metrics):
        if not re.search(path_pattern, path.rpartition("/warehouse")[2]):
            return original_write(df, path, **metrics)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", finished
        ).parquet(path)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(tables, "write_measured", write_then_fail)
        yield
