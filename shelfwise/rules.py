"""Business rules of the stock report.

Defaults keep the report's standard rules, including five behaviours that look
like mistakes.  Each can be switched off on its own; ``Rules.corrected()``
switches off all five.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Trailing sales windows of the report, in days.
SALES_WINDOWS = (7, 14, 30, 60, 90, 180)


@dataclass(frozen=True)
class Rules:
    # Corrections, all off by default.
    merge_snapshots: bool = False
    """Sum the two stock views per key instead of stacking them."""
    staging_internal_only: bool = False
    """Count a staging flag only at internal locations (the standard rule
    lets ``usage = 'internal'`` guard only the adjustment flag)."""
    null_date_wins: bool = True
    """When merging last dates across systems, a missing date beats a real
    one (newest first with NULLs first, keeping the top candidate)."""
    transfer_statuses: tuple[str, ...] = ("shipped",)
    """Transfer statuses whose arrival dates count.  The standard rule keeps
    only ``shipped`` lines, whose dates are already nulled."""
    elapsed_lead_time: bool = False
    """Lead time as elapsed days rather than a difference of days of month."""

    # Parameters, with their standard values.
    prefix: str = "P"
    """Product codes of stocked products start with this (case-sensitive)."""
    windows: tuple[int, ...] = SALES_WINDOWS
    rate_window: int = 60
    """Sales window used for labels and days of cover."""
    overflow: float = 9999999.0
    """Days of supply reported when the cover is unknown."""
    receipt_shift_hours: int = 7
    """Shift applied to system A receipt times (UTC to local time)."""
    vendor_location: int = 8
    """System B location that receipts come from."""
    customer_location: int = 9
    """System B location that deliveries go to."""

    @classmethod
    def corrected(cls) -> "Rules":
        return cls(
            merge_snapshots=True,
            staging_internal_only=True,
            null_date_wins=False,
            transfer_statuses=("received", "done"),
            elapsed_lead_time=True,
        )

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)
