"""An append-only log of the parameters, metrics and status of each training run."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from secondcart.operators.reshape import create_report_df
from secondcart.sources.stored import StoredTable

SCHEMA = (
    "run_id string, parent_run_id string, run_name string, logged_at timestamp, "
    "kind string, key string, text_value string, number_value double"
)


@dataclass
class Run:
    """An active run. Child runs append to their parent's list of entries."""

    name: str
    parent_id: str | None = None
    entries: list[tuple] = field(default_factory=list)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def child(self, name: str) -> Run:
        """Create a nested run, such as one per candidate model."""
        return Run(name, self.run_id, self.entries)

    def log_parameters(self, **parameters: object) -> None:
        """Record run inputs and decisions as string parameters."""
        for key, value in parameters.items():
            self._add("parameter", key, str(value), None)

    def log_metrics(self, **metrics: float | None) -> None:
        """Record numeric metrics."""
        for key, value in metrics.items():
            self._add("metric", key, None, value)

    def log_status(self, status: str) -> None:
        """Record the run's final status."""
        self._add("status", "status", status, None)

    def _add(self, kind: str, key: str, text: str | None, number: float | None) -> None:
        now = datetime.now(timezone.utc)
        self.entries.append(
            (self.run_id, self.parent_id, self.name, now, kind, key, text, number)
        )


@contextmanager
def logged_run(log: StoredTable, name: str) -> Iterator[Run]:
    """Start a run and append its entries to ``log`` on exit, even if it fails."""
    run = Run(name)
    try:
        yield run
    except Exception as error:
        run.log_status(f"failed: {error}")
        raise
    finally:
        log.append(create_report_df(log.spark, run.entries, SCHEMA))
