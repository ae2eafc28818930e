"""Feed sources: the delivered tables, landing of raw lines, audit log and raw text files."""

from feedwright.sources.feeds import FeedTables
from feedwright.sources.landing import (
    classify_redemption_lines,
    land_member_lines,
    land_redemption_lines,
    rejected_redemption_lines,
)

__all__ = [
    "FeedTables",
    "classify_redemption_lines",
    "land_member_lines",
    "land_redemption_lines",
    "rejected_redemption_lines",
]
