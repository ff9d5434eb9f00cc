"""Fault injection helpers for testing job recovery."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from presstally import filesystem


@contextmanager
def stop_before_commit(batch: str, table: str = "") -> Iterator[None]:
    """Inject and expect a failure after ``table`` writes ``batch`` but before it commits."""
    original_publish = filesystem.publish_small_file

    def failing_publish(spark, path, content):
        if f"{table}/commits/" in path and path.endswith(f"-{batch}.json"):
            raise OSError("stopped for the test")
        original_publish(spark, path, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "publish_small_file", failing_publish)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
