"""Incremental load windows that select source rows by their UTC ingestion date."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from stockflow.functions.dates import within_utc_days
from stockflow.storage.stored_table import CommitMetadata


@dataclass(frozen=True)
class Load:
    """An inclusive range of ingestion dates. Duplicates share a ``loaded_at``, so they fall in the same window."""

    number: int
    since: date | None = None
    through: date | None = None

    def rows_of(self, source: DataFrame) -> DataFrame:
        """Filter a source to the rows in this load window."""
        return source.filter(within_utc_days("loaded_at", self.since, self.through))

    def is_recorded_in(self, metadata: CommitMetadata) -> bool:
        """Return whether this load was already applied. Raise if a different load has its number or overlaps it."""
        start, end = self._days
        for number, date_range in metadata.get("loads", {}).items():
            if (int(number), date_range) == (self.number, self._days):
                return True
            if int(number) == self.number or (
                date_range[0] <= end and start <= date_range[1]
            ):
                raise ValueError(
                    f"{self} clashes with load {number}, applied for {date_range[0]} through {date_range[1]}"
                )
        return False

    def recorded_in(self, metadata: CommitMetadata) -> CommitMetadata:
        """Return a copy of the commit metadata with this load added."""
        return {
            **metadata,
            "loads": {**metadata.get("loads", {}), str(self.number): self._days},
        }

    @property
    def _days(self) -> list[str]:
        return [
            (self.since or date.min).isoformat(),
            (self.through or date.max).isoformat(),
        ]


def build_load_windows(cutoffs: Iterable[date]) -> list[Load]:
    """Split all dates into load windows numbered from 1: one ending on each cutoff, plus a final open-ended one."""
    ends = sorted(set(cutoffs))
    starts = [None, *(end + timedelta(days=1) for end in ends)]
    return [
        Load(number, since, through)
        for number, (since, through) in enumerate(zip(starts, [*ends, None]), 1)
    ]
