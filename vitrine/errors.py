"""Exceptions raised when a job rejects its input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException


class PublicationRejectedError(RuntimeError):
    """A new table version failed validation, so readers still see the previous version."""


class ContractViolationError(PublicationRejectedError):
    """A table's schema does not match its data contract."""


class InvalidStateError(ValueError):
    """The requested state code is invalid. ``value`` holds the raw parameter."""

    def __init__(self, value: str) -> None:
        super().__init__(
            f"estado must be one of the 27 state codes, such as SP, but was {value!r}"
        )
        self.value = value


@contextmanager
def reject_unreadable_files() -> Iterator[None]:
    """Re-raise Spark file read failures as ``PublicationRejectedError`` with the file path and root cause."""
    try:
        yield
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise PublicationRejectedError(
            error.getMessageParameters()["errorMessage"]
        ) from error
    except Py4JJavaError as error:
        java_error = cause = error.java_exception
        if not str(java_error.getMessage()).startswith("[FAILED_READ_FILE"):
            raise
        while cause.getCause() is not None:
            cause = cause.getCause()
        path = java_error.getMessageParameters().get("path")
        raise PublicationRejectedError(
            f"{path} cannot be read: {cause.getMessage()}"
        ) from error
