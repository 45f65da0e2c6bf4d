"""Table specs. A single spec drives a table's creation, loading, validation and partition layout."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from playmart.functions.times import Days, is_on_dates

_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_LONG_ROW_BYTES = 750


def _validate_name(name: str) -> None:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )


@dataclass(frozen=True)
class Field:
    """A column definition. `width` limits string length in UTF-8 bytes; `required` means NOT NULL."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False

    def __post_init__(self) -> None:
        _validate_name(self.name)


@dataclass(frozen=True)
class DayPartitioning:
    """Partitions rows by the date of `column`. `part()` returns that date."""

    column: str

    def part(self) -> Column:
        return col(self.column).cast("date")

    def selects(self, days: Days) -> Column:
        return is_on_dates(self.column, days)

    def folder_columns(self) -> dict[str, Column]:
        return {"day": self.part()}

    def folder_values(self, day: date | None) -> dict[Field, object]:
        return {Field("day", "date"): day}


@dataclass(frozen=True)
class MonthPartitioning(DayPartitioning):
    """Partitions rows by year and month. Set `prefix` to avoid name collisions with data columns."""

    prefix: str = ""

    def folder_columns(self) -> dict[str, Column]:
        year, month = self.folder_values(None)
        return {year.name: F.year(self.column), month.name: F.month(self.column)}

    def folder_values(self, day: date | None) -> dict[Field, object]:
        units = ("year", "month")
        return {
            Field(self.prefix + unit, "int"): getattr(day, unit, None) for unit in units
        }


@dataclass(frozen=True)
class HashPartitioning:
    """Hash-partitions rows on `column` into `buckets` folders. `part()` returns a row's bucket."""

    column: str
    buckets: int

    def part(self) -> Column:
        return pmod(xxhash64(self.column), lit(self.buckets)).cast("int")

    def selects(self, buckets: Collection[int]) -> Column:
        return self.part().isin(list(buckets))

    def folder_columns(self) -> dict[str, Column]:
        return {"bucket": self.part()}

    def folder_values(self, bucket: int | None) -> dict[Field, object]:
        return {Field("bucket", "int"): bucket}


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    `key` is declared but not enforced; with `identity` its values are generated on insert.
    `split` defines partitions that can be read and overwritten independently. A table with an
    `owner` holds that table's bookkeeping data and is dropped along with it.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    identity: bool = False
    split: DayPartitioning | HashPartitioning | None = None
    owner: Table | None = None

    def __post_init__(self) -> None:
        _validate_name(self.name)
        if len(set(self.columns)) != len(self.columns):
            raise ValueError(f"{self.name} declares a column twice")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def supplied_fields(self) -> tuple[Field, ...]:
        """The fields that an insert must provide: all except an identity key."""
        return tuple(
            f for f in self.fields if not (self.identity and f.name == self.key)
        )

    @property
    def supplied_columns(self) -> list[str]:
        return [field.name for field in self.supplied_fields]

    @property
    def required_columns(self) -> list[str]:
        return [
            f.name for f in self.supplied_fields if f.required or f.name == self.key
        ]

    @property
    def time_column(self) -> str | None:
        """The column used for date partitioning, or else the first `timestamp_ntz` column, if any."""
        if isinstance(self.split, DayPartitioning):
            return self.split.column
        return next(
            (field.name for field in self.fields if field.type == "timestamp_ntz"), None
        )

    @property
    def has_long_rows(self) -> bool:
        """True if the declared string widths allow a row to be much larger than its hash."""
        return sum(field.width or 0 for field in self.fields) > _LONG_ROW_BYTES

    @property
    def folder_fields(self) -> tuple[Field, ...]:
        """The partition columns, outermost first."""
        return (*(self.split.folder_values(None) if self.split else ()), Field("load"))

    @property
    def schema(self) -> str:
        return to_ddl(self.fields)


def fields(**types: str) -> tuple[Field, ...]:
    """Declare nullable fields with no width limit: `fields(user_id="bigint", level="string")`."""
    return tuple(Field(name, type_name) for name, type_name in types.items())


def to_ddl(schema_fields: tuple[Field, ...]) -> str:
    """Format the fields as a Spark DDL schema string."""
    return ", ".join(f"`{field.name}` {field.type}" for field in schema_fields)
