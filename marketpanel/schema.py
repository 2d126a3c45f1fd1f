"""Table definitions and row-level constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Rule:
    """A check constraint on ``column``. As in SQL, a condition that evaluates to null passes."""

    name: str
    column: str
    condition: str


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table, named ``layer.table``.

    Attributes:
        columns: Ordered mapping of column name to Spark SQL type.
        key: The natural key.
        rules: Check constraints, in reporting order.
        parent: The table that every row must reference by foreign key.
        partition: A low-cardinality integer expression to partition by. An upsert rewrites
            only the affected partitions.
        reject_columns: If given, rows written with a non-null ``reason`` are quarantined in
            :attr:`rejects`, which has these additional columns.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    parent: Table | None = None
    partition: str | None = None
    reject_columns: Mapping[str, str] | None = None

    @property
    def layer(self) -> str:
        return self.name.partition(".")[0]

    @property
    def short_name(self) -> str:
        return self.name.partition(".")[2]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def rejects(self) -> Table:
        """The quarantine table for this table's rejected rows."""
        if not self.reject_columns:
            raise ValueError(f"{self.name} sets no rows aside")
        return replace(
            self,
            name=f"rejects.{self.short_name}",
            columns={**self.columns, **self.reject_columns},
            rules=(),
            parent=None,
            reject_columns=None,
        )
