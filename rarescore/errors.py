"""User-facing exceptions for invalid inputs and settings."""


class InputError(ValueError):
    """The input tables are not valid for the requested job."""


class SettingsError(ValueError):
    """A setting is out of range, missing, or inconsistent with the run being resumed."""
