"""Errors that callers are expected to handle."""


class GateError(ValueError):
    """A header or an output table failed validation."""


class PublishConflict(RuntimeError):
    """Another writer published to a store while a draft was being written."""
