"""Exceptions that callers can catch and handle."""


class MarketmillError(Exception):
    """Base class for all errors raised by this library."""


class UnreadableInputError(MarketmillError):
    """An input path is missing or is not in the expected format."""


class SchemaMismatchError(MarketmillError):
    """A dataset is missing a declared column or has a column of the wrong type."""


class InvalidRequestError(MarketmillError, ValueError):
    """A parameter, statement or request is invalid."""


class InsufficientDataError(MarketmillError):
    """The input is too small to produce a meaningful result."""


class ConvergenceError(MarketmillError):
    """An iterative fit reached its iteration limit without converging."""


class StepFailedError(MarketmillError):
    """A batch step failed and has no retries left."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step {step} failed: {cause}")
        self.step = step
