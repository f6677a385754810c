"""Exceptions raised by jobs."""

from collections.abc import Iterable


class LarderError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(LarderError):
    """Raised when a table is not found in any of the searched locations."""


class MissingColumnsError(LarderError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"{table} lacks required columns: {', '.join(self.columns)}")


class DataQualityError(LarderError):
    """Raised when data fails a quality check that must pass before anything is written."""
