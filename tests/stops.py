"""Fault injection helpers that simulate a job crash at a chosen point."""

import shutil
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from pricelens.sources.files import FileSystemPath


@contextmanager
def stopped_at(owner, method, call, after=False):
    """Inject a failure just before (or after) the nth call to a method and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


@contextmanager
def stopped_while_renaming(is_copied):
    """Simulate a non-atomic object store rename failing after a partial copy and assert that the block raises."""

    def fail_after_partial_copy(source, destination):
        source_dir = Path(source.mounted_path())
        for file in filter(is_copied, filter(Path.is_file, source_dir.rglob("*"))):
            target = Path(destination, file.relative_to(source_dir))
            target.parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(file, target)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(FileSystemPath, "move_to", fail_after_partial_copy)
        yield
