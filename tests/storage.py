"""Helpers for inspecting stored files and injecting storage failures."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from dinemart.sources.files import HadoopPath
from dinemart.sources.warehouse import Warehouse


def list_files(directory: HadoopPath | Path, pattern: str = "**/*") -> set[Path]:
    return set(Path(str(directory).removeprefix("file:")).glob(pattern))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same directory under a new database name to simulate a later session without a metastore."""
    return Warehouse(
        warehouse.spark, str(warehouse.root), f"reopened_{uuid.uuid4().hex}"
    )


@contextmanager
def failing_after_moves(moves: int) -> Iterator[None]:
    """Inject an OSError after `moves` successful file moves and assert that the block raises it."""
    original_move = HadoopPath.move_to
    move_counter = count()

    def move_or_fail(source: HadoopPath, target: HadoopPath) -> None:
        if next(move_counter) >= moves:
            raise OSError("storage went away")
        original_move(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(HadoopPath, "move_to", move_or_fail)
        yield
