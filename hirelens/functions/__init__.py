"""Scalar column functions: time parsing, exact money and key normalisation."""

from .keys import location_key
from .money import EXACT_MONEY, exact_money, fine_sum, inexact_money, money_units, round_mean, round_money
from .timefmt import (DAY_FORMAT, RENTAL_TIME_FORMAT, day_key, duration_seconds, epoch_seconds,
                      parse_rental_time, seconds_to_hours)

__all__ = [
    "DAY_FORMAT", "EXACT_MONEY", "RENTAL_TIME_FORMAT", "day_key", "duration_seconds", "epoch_seconds",
    "exact_money", "fine_sum", "inexact_money", "location_key", "money_units", "parse_rental_time", "round_mean", "round_money",
    "seconds_to_hours",
]
