"""Exception types that callers may want to handle separately."""


class DataQualityError(ValueError):
    """Raised when a job in strict mode encounters invalid data that it would otherwise skip or quarantine."""


class UsageError(ValueError):
    """Raised when a job is asked to perform an unsafe operation."""


class ConcurrentCommitError(RuntimeError):
    """Raised when another job commits first. No changes from this commit are visible, so the job is safe to retry."""


class LostCheckpointError(RuntimeError):
    """Raised when a stream's checkpoint does not match the one used to write its tables."""
