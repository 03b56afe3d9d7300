"""Exceptions that fail a job."""


class ScoreloomError(Exception):
    """Base class for errors raised by this library."""


class MissingDataError(ScoreloomError):
    """A required date partition or dataset doesn't exist."""


class MissingModelError(ScoreloomError):
    """No usable model matches the request."""


class UnloadableVersionError(MissingModelError):
    """A version is registered, but its model artifact is missing or corrupt."""

    def __init__(self, name: str, version: int, reason: str) -> None:
        super().__init__(f"version {version} of {name} {reason}")
        self.number = version


class ModelTooLargeError(ScoreloomError):
    """A model file is too large to distribute to every executor."""


class ValidationError(ScoreloomError):
    """Data failed a required validation check."""
