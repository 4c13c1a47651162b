"""Fault injection that fails a job just before a table write."""

from contextlib import contextmanager

import pytest

from creaseline.sources.warehouse import Table


@contextmanager
def fail_before_write(table_name):
    """Inject a failure before the write to `table_name` and assert that the block raises it."""
    original_write = Table._write

    def write_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped on purpose")
        return original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Table, "_write", write_or_fail)
        yield
