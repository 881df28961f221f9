"""Schema definition for uploaded files: the file naming convention and required columns."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, replace
from importlib import resources

COLUMN_TYPES = ("string", "double", "int")
_COLUMN_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


@dataclass(frozen=True)
class RecordColumn:
    """A column's CSV header and data type. Tables use the lowercased header as the column name."""

    header: str
    type: str

    def __post_init__(self) -> None:
        if not _COLUMN_NAME_PATTERN.fullmatch(self.header):
            raise ValueError(
                f"column name {self.header!r} may only hold letters, digits and underscores"
            )
        if self.type not in COLUMN_TYPES:
            raise ValueError(
                f"column {self.header} has type {self.type!r}; use one of {COLUMN_TYPES}"
            )

    @property
    def name(self) -> str:
        """The column name used in tables."""
        return self.header.lower()


@dataclass(frozen=True)
class RecordSchema:
    """The naming convention and ordered, typed columns of an uploaded file.

    With ``lenient_names``, ingestion also accepts file names that only match the less strict legacy convention.
    """

    file_prefix: str
    date_stamp_length: int
    time_stamp_length: int
    columns: tuple[RecordColumn, ...]
    lenient_names: bool = False

    def __post_init__(self) -> None:
        if not self.columns or len(set(self.names)) != len(self.columns):
            raise ValueError("a schema needs at least one column, and no name twice")

    @classmethod
    def from_json(cls, text: str) -> RecordSchema:
        """Parse a JSON schema definition. See ``record_schema.json`` in this package for the format."""
        document = json.loads(text)
        columns = tuple(RecordColumn(**column) for column in document.pop("columns"))
        return cls(columns=columns, **document)

    @property
    def names(self) -> list[str]:
        """The column names used in tables."""
        return [column.name for column in self.columns]

    @property
    def headers(self) -> list[str]:
        """The column names used in CSV headers."""
        return [column.header for column in self.columns]

    @property
    def number_columns(self) -> list[RecordColumn]:
        """The columns that must be parsed as numeric types."""
        return [column for column in self.columns if column.type != "string"]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    def labelled(self) -> RecordSchema:
        """Return the training file schema, which appends the label column (actual sales)."""
        return replace(
            self, columns=(*self.columns, RecordColumn("Item_Outlet_Sales", "double"))
        )


RECORD_SCHEMA = RecordSchema.from_json(
    resources.files(__package__).joinpath("record_schema.json").read_text("utf-8")
)
