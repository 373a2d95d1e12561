"""Exceptions that abort a job."""


class DataCheckError(RuntimeError):
    """The data failed a check that downstream steps rely on."""


class IncompleteTableError(RuntimeError):
    """A warehouse table is missing, or the write that produced it never finished."""
