"""Retention for long-running jobs: delete loads that the job itself wrote and later superseded."""

import time
from collections import defaultdict, deque
from collections.abc import Collection
from datetime import timedelta

from tillmark.files import ManagedFolder


class Retention:
    """Retains superseded loads for ``grace_period`` so readers can finish. Never deletes loads from earlier runs."""

    def __init__(self, grace_period: timedelta) -> None:
        self._grace = grace_period
        self._in_use: dict[str, list[ManagedFolder]] = defaultdict(list)
        self._replaced: deque[tuple[float, ManagedFolder]] = deque()

    def record(
        self,
        table_path: str,
        new_load: ManagedFolder,
        referenced_loads: Collection[str],
    ) -> None:
        """Track a new load, and schedule the table's tracked loads for deletion unless in ``referenced_loads``."""
        loads = [*self._in_use[table_path], new_load]
        expires_at = time.monotonic() + self._grace.total_seconds()
        self._in_use[table_path] = [
            load for load in loads if load.name in referenced_loads
        ]
        self._replaced.extend(
            (expires_at, load) for load in loads if load.name not in referenced_loads
        )

    def sweep(self) -> None:
        """Delete superseded loads whose grace period has expired."""
        while self._replaced and self._replaced[0][0] <= time.monotonic():
            self._replaced.popleft()[1].remove()
