"""Thresholds, clock and periods used across the library, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Config:
    """Defaults describe a UTC+07:00 network observed over 2023 and 2024.

    Every operator takes a ``Config`` so that thresholds, the local clock and the
    audit period can be changed without touching code.
    """

    # Local clock of the network: offset text as sent, and its value in seconds.
    local_offset: str = "+07:00"
    local_offset_seconds: int = 7 * 3600
    # Weather validity bounds; the bounds themselves are valid values.
    temp_lo: float = 0.0
    temp_hi: float = 45.0
    pres_lo: float = 950.0
    pres_hi: float = 1050.0
    wdir_lo: float = 0.0
    wdir_hi: float = 360.0
    # Night-time UV rule: local hour >= night_start or <= night_end and UV above threshold.
    night_start: int = 19
    night_end: int = 5
    uv_threshold: float = 0.1
    # Hour range audited for gaps, local wall clock, both ends inclusive.
    period_start: str = "2023-01-01 00:00:00"
    period_end: str = "2024-12-31 23:00:00"
    # Day thresholds of the monthly table.
    rainy_day_mm: float = 1.0
    polluted_day_pm25: float = 50.0
    # Late-data policy of the live daily roll-up: a day closes this long after it ends.
    close_after_hours: int = 48
    # A row counts as late in the arrival profile when its delay exceeds this.
    late_after_hours: float = 24.0
    # Wind rose geometry.
    rose_sectors: int = 16
    rose_speed_classes: int = 5
    # Export precision.
    round_scale: int = 2
    years: tuple = field(default=(2023, 2024))


DEFAULT_CONFIG = Config()
