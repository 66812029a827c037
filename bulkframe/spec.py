"""Value types shared by every job: table names, write results and errors."""

from __future__ import annotations

from dataclasses import dataclass


class BulkError(RuntimeError):
    """A bulk call failed. Messages name positions, columns and rules, never row values."""

    def __init__(self, message: str, *, position: int | None = None, column: str | None = None,
                 rule: str | None = None, batch: int | None = None):
        super().__init__(message)
        self.position = position
        self.column = column
        self.rule = rule
        self.batch = batch


@dataclass(frozen=True)
class TableName:
    """An optional schema plus a table. Names are kept exactly: no trimming or case folding."""

    table: str
    schema: str | None = None

    def __post_init__(self):
        for label, value in (("table", self.table), ("schema", self.schema)):
            if value is None and label == "schema":
                continue
            if not isinstance(value, str) or not value.strip():
                raise ValueError(f"{label} name must be a non-blank string")
            if "\x00" in value:
                raise ValueError(f"{label} name must not contain NUL")

    def with_target(self, schema: str) -> "TableName":
        """Resolve a per-call target schema against this mapping's table name."""
        target = TableName(self.table, schema)
        if self.schema is not None and self.schema != schema:
            raise ValueError("the target schema differs from the schema the mapping names")
        return target


@dataclass(frozen=True)
class WriteResult:
    """What one bulk insert wrote: its rows, and how many load batches they came in."""

    affected_rows: int
    batches: int
