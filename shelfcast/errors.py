"""Exceptions raised by shelfcast jobs."""


class ShelfcastError(Exception):
    """Base class for all errors raised explicitly by this package."""


class SettingsError(ShelfcastError):
    """Settings or arguments are incomplete or contradict each other."""


class DataQualityError(ShelfcastError):
    """The data violates a constraint that the job depends on."""


class StaleInputError(ShelfcastError):
    """An input has changed since an earlier stage validated it."""


class ModelError(ShelfcastError):
    """A model is corrupt, receives the wrong features, or fails a quality gate."""
