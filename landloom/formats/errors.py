"""Exception type shared by all decoders."""


class DecodeError(ValueError):
    """Raised when a file cannot be decoded. The message is a short reason code used in reports."""
