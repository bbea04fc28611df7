"""Input validation errors raised by jobs."""

from collections.abc import Collection


class InputError(ValueError):
    """Raised when the input cannot be processed as requested; the message explains why."""


def require_choice(option_name: str, choice: object, allowed: Collection) -> None:
    """Raise ``InputError`` if ``choice`` is not one of the allowed values."""
    if choice not in allowed:
        raise InputError(
            f"Unknown {option_name} {choice!r}; choose from {list(allowed)}."
        )
