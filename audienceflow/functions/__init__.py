"""Column expressions shared by every job."""

from audienceflow.functions.feed_columns import (
    amount_cents,
    blank_to_null,
    business_code,
    channel_code,
    epoch_ms_to_day,
    iso_day,
    platform_code,
    three_band_grade,
)

__all__ = [
    "amount_cents",
    "blank_to_null",
    "business_code",
    "channel_code",
    "epoch_ms_to_day",
    "iso_day",
    "platform_code",
    "three_band_grade",
]
