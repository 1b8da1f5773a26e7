"""Fault injection: fail a job mid-write to verify that it recovers on restart."""

from collections.abc import Callable
from typing import NoReturn

from paystrata.sources.warehouse import Table, Warehouse


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse wrapper that fails writes to the `stop_at` table.

    The failure occurs at the worst point: after the data files are written but before the commit.
    """

    def __init__(self, warehouse: Warehouse, stop_at: str):
        super().__init__(warehouse.spark, warehouse.folder.root, warehouse.schema)
        self._stop_at = stop_at

    def table(self, name: str) -> Table:
        return (
            _FaultInjectingTable(self, name)
            if name == self._stop_at
            else super().table(name)
        )


class _FaultInjectingTable(Table):
    def _commit(self, *args: object) -> NoReturn:
        raise InjectedFailure(f"stopped while writing {self.name}")


def run_with_injected_failure(
    job: Callable[[Warehouse], object], warehouse: Warehouse, stop_at: str
) -> None:
    """Run a job against a warehouse and inject a failure when it writes the `stop_at` table."""
    try:
        job(FaultInjectingWarehouse(warehouse, stop_at))
    except InjectedFailure:
        return
    raise RuntimeError(f"the job never wrote {stop_at}")
