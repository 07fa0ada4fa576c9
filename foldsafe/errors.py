"""Exception types raised by foldsafe jobs."""


class FoldsafeError(Exception):
    """Base class for all foldsafe exceptions."""


class InputError(FoldsafeError, ValueError):
    """An input is missing, lacks required columns or is unsuitable for the requested job."""


class QualityGateError(FoldsafeError):
    """A result failed a quality gate."""
