"""Errors raised by jobs and lookups."""


class EmptyInputError(ValueError):
    """The input holds no trip, so a batch run writes nothing."""


class UnusableTripsError(ValueError):
    """A strict run met trips without a usable pickup time, so it writes nothing."""


class InvalidHourError(ValueError):
    """A requested hour is outside 0 to 23."""


class NotFoundError(LookupError):
    """Nothing is stored for the request."""
