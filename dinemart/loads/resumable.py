"""Load user deliveries sequentially so that the job can resume after an interruption at any point.

Each delivery writes to two tables and the job may fail between the writes, so both steps are
checkpointed in the warehouse directory. The fact table append uses its label as an idempotency key.
The upsert is safe to retry because no later delivery starts until it has been checkpointed.
"""

from __future__ import annotations

from itertools import groupby
from typing import Literal, NamedTuple

from dinemart.loads.batch import upsert_profiles
from dinemart.schemas import USER_FEED
from dinemart.sources.deliveries import list_deliveries, read_lines
from dinemart.sources.feeds import flatten_visits, ingest_lines
from dinemart.sources.files import HadoopPath
from dinemart.sources.warehouse import Warehouse


class LoadStep(NamedTuple):
    """A step that writes one delivery's data to one table."""

    delivery: str
    part: Literal["visits", "profiles"]
    path: str

    @property
    def label(self) -> str:
        return f"delivery-{self.delivery}-{self.part}"


def get_pending_steps(warehouse: Warehouse, input_path: str) -> list[LoadStep]:
    """Return the pending steps for the deliveries in `input_path`, in execution order."""
    completed_labels = set(_progress_folder(warehouse).names())
    deliveries = list_deliveries(warehouse.spark, input_path)
    steps = [
        LoadStep(name, part, path)
        for name, path in deliveries.items()
        for part in ("visits", "profiles")
    ]
    return [step for step in steps if step.label not in completed_labels]


def load_user_deliveries(
    warehouse: Warehouse, input_path: str, *, max_steps: int | None = None
) -> list[LoadStep]:
    """Run the pending steps, up to `max_steps` if set, and return the steps that ran."""
    steps = get_pending_steps(warehouse, input_path)[:max_steps]
    for path, delivery_steps in groupby(steps, lambda step: step.path):
        documents, counts = ingest_lines(read_lines(warehouse.spark, path), USER_FEED)
        for step in delivery_steps:
            if step.part == "visits":
                warehouse.append_visits(flatten_visits(documents), step.label)
            elif counts.accepted:
                upsert_profiles(warehouse, USER_FEED, documents)
            (_progress_folder(warehouse) / step.label).make()
    return steps


def _progress_folder(warehouse: Warehouse) -> HadoopPath:
    return warehouse.root / "progress" / USER_FEED.name
