"""Exception types raised by tickflow."""


class TickflowError(Exception):
    """Base class of the errors raised by this library."""


class ConfigurationError(TickflowError):
    """The session, catalog or a storage location is misconfigured for the job."""


class EmptyBatchError(TickflowError):
    """Cleaning left no rows, so there is nothing to write."""


class NoPartitionsError(TickflowError):
    """The curated zone has no partitions to load."""


class RejectedResponsesError(TickflowError):
    """A response failed validation during a strict ingest."""


class DestinationNotEmptyError(TickflowError):
    """The destination for a new zone already contains data."""


class VerificationError(TickflowError):
    """The written files do not match the expected data."""
