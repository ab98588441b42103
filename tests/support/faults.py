"""Fault injection for failing a job at a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from weekone.sources.folders import Folder

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stop_before_publishing(table: str) -> Iterator[None]:
    """Inject a failure before publishing to a path ending in ``table``; expect the block to raise."""
    original_adopt = Folder.adopt

    def adopt_or_fail(folder: Folder, source: str, name: str) -> None:
        if folder.location.endswith(str(table)):
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_adopt(folder, source, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "adopt", adopt_or_fail)
        yield
