"""Fault injection helpers that simulate job crashes and unreadable files."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from strata.sources.folders import Location

_INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped(when: str, table: str):
    """Inject a failure just `before` or `after` a job publishes to `table`; assert that it raises."""
    original_rename = Location.rename

    def failing_rename(source: Location, target: Location) -> None:
        is_publishing = f"/{table}/" in target.path and not target.path.endswith(
            ".json"
        )
        if not is_publishing or when == "after":
            original_rename(source, target)
        if is_publishing:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with patch.object(Location, "rename", failing_rename), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield


@contextmanager
def unreadable(files):
    """Temporarily overwrite `files` with zeros so that any job reading them fails."""
    paths = [Path(str(file).removeprefix("file://")) for file in files]
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
