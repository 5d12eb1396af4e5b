"""Exceptions raised for data problems, as opposed to programming errors."""


class StarloomError(Exception):
    """Base class for Starloom data errors."""


class IngestError(StarloomError):
    """A batch folder contains a malformed file or has no data to load."""


class NothingToLoadError(StarloomError):
    """No user snapshot exists, so the load's batch date cannot be determined."""


class UnparseableValuesError(StarloomError):
    """A strict sync found keys or dates that cannot be parsed."""


class OutOfOrderChangeError(StarloomError):
    """A change is dated on or before the start of the version that it would close."""


class ConstraintViolationError(StarloomError):
    """Loaded rows violate a key or not-null constraint."""


class GateFailed(StarloomError):
    """A loaded batch failed the post-load quality checks."""


class WriteConflictError(StarloomError):
    """The warehouse state does not match the state a write expected."""


class SizeLimitExceededError(StarloomError):
    """A table expected to be small, such as the feature catalogue, exceeds its size limit."""
