"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

_FAULT_MESSAGE = "stopped for the test"


@contextmanager
def stopped_at(owner, name, after=False):
    """Inject a fault at (or just after) the first ``owner.name`` call and expect the job to fail."""
    original = getattr(owner, name)

    def inject_fault(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise InterruptedError(_FAULT_MESSAGE)

    expect_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match=_FAULT_MESSAGE
    )
    with patch.object(owner, name, inject_fault), expect_failure:
        yield


def delete_last_commit(namespace, table):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    (namespace.folder / "_progress" / table.name / "commits").children()[-1].remove()
