"""Column expressions shared by the operators."""

from bracketry.functions.expressions import (
    LOG_LOSS_EPSILON,
    ascii_digits,
    casefold,
    clipped_log_loss,
    first_digit_run,
    loser_location,
    strip_unicode_space,
)

__all__ = [
    "LOG_LOSS_EPSILON",
    "ascii_digits",
    "casefold",
    "clipped_log_loss",
    "first_digit_run",
    "loser_location",
    "strip_unicode_space",
]
