"""Typing of CSV cells against the fixed trip schema.

A line is split at commas; a cell wrapped in double quotes loses them; an empty
cell is NULL. A non-empty cell is typed only when it has the written form of its
column's type, otherwise it is NULL:

* INT: an optional sign and digits, within the 32-bit range;
* DOUBLE: a decimal number with an optional exponent;
* TIMESTAMP: a valid ``yyyy-MM-dd``, optionally followed by a space or ``T`` and
  ``HH:mm:ss`` with an optional fraction; a bare date is midnight and a UTC
  offset makes the cell NULL;
* STRING: any text, white space kept.

The form is checked with a regular expression before the cast because Spark's
casts are more lenient than the file format (``try_cast`` to ``timestamp_ntz``
drops a UTC offset, and a double cast accepts ``NaN`` or ``1d``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Written forms of the typed cells. They end in \z because $ also matches before a last line break.
END = r"\z"
INT_FORM = r"^[+-]?[0-9]+\z"
DOUBLE_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"


def split_cells(line: Column | str) -> Column:
    """Split a CSV line at every comma, keeping empty trailing cells."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, ",", -1)


def cell_at(cells: Column, index: int) -> Column:
    """The cell at a 0-based position with surrounding double quotes removed.

    A missing cell (a short row) is NULL; an empty cell stays the empty string.
    """
    return unquoted(F.get(cells, index))


def unquoted(raw: Column) -> Column:
    """A cell as written without the double quotes around it, if it has them."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    return F.when(quoted, raw.substr(F.lit(2), F.length(raw) - 2)).otherwise(raw)


def _form_and_cast(data_type: DataType) -> tuple[str | None, str | None]:
    if isinstance(data_type, IntegerType):
        return INT_FORM, "int"
    if isinstance(data_type, DoubleType):
        return DOUBLE_FORM, "double"
    if isinstance(data_type, TimestampNTZType):
        return TIMESTAMP_FORM, "timestamp_ntz"
    if isinstance(data_type, TimestampType):
        return TIMESTAMP_FORM, "timestamp"
    if isinstance(data_type, StringType):
        return None, None
    raise TypeError(f"no CSV cell form for {data_type.simpleString()}")


def typed_cell(cell: Column, data_type: DataType, forms_known: Column | None = None) -> Column:
    """Type one cell by its column's type; NULL when empty or not of the form.

    ``forms_known`` is an optional per-line flag that is true only when every
    cell of the line already has its column's form (see :func:`line_form`);
    the per-cell form check is then skipped.
    """
    form, cast = _form_and_cast(data_type)
    if form is None:
        return F.nullif(cell, F.lit(""))
    # An empty or NULL cell fails every form and casts to NULL, so it needs no test of its own.
    has_form = cell.rlike(form) if forms_known is None else (forms_known | cell.rlike(form))
    return F.when(has_form, cell.try_cast(cast))


def cell_is_valid(cell: Column, data_type: DataType, forms_known: Column | None = None) -> Column:
    """True when the cell is missing, empty, or of its column's form."""
    blank = cell.isNull() | (cell == F.lit(""))
    return blank | typed_cell(cell, data_type, forms_known).isNotNull()


def line_form(data_types: list[DataType]) -> str:
    """A regular expression matched by a line whose cells all have their columns' forms.

    Exactly one cell per type, unquoted, each empty or of its form; a string
    cell is any text without a comma. Cells are atomic groups, so matching
    never backtracks into a finished cell. A line that does not match may
    still be well formed (quoted cells, for instance) and is checked cell by cell.
    """
    parts = []
    for data_type in data_types:
        form, _ = _form_and_cast(data_type)
        parts.append("[^,]*+" if form is None else f"(?>{form.removeprefix("^").removesuffix(END)})?+")
    return "^" + ",".join(parts) + END
