"""Sales channel name normalization and allow/deny list filtering."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, when

from stockflow.functions.columns import ColumnOrName, as_column

# Default allow and deny lists for reporting.
ALLOWED_CHANNELS = ("online", "retail", "wholesale")
EXCLUDED_CHANNELS = ("others",)

# Goods receipts are booked to this channel's stock.
RECEIVING_CHANNEL = "online"

# Unicode whitespace. Spark's built-in trim only removes U+0020, leaving tabs and ideographic spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Fast path: most rows already have one of these values, and comparing is several times cheaper than trimming.
CANONICAL_CHANNELS = ALLOWED_CHANNELS + EXCLUDED_CHANNELS


def channel_key(channel: ColumnOrName = "channel") -> Column:
    """Normalize a channel string by trimming Unicode whitespace and lowercasing. Nulls are preserved."""
    column = as_column(channel)
    return when(column.isin(*CANONICAL_CHANNELS), column).otherwise(
        lower(btrim(column, lit(WHITESPACE)))
    )


def _normalize_channel_names(names: Iterable[str]) -> tuple[str, ...]:
    if isinstance(names, str):
        raise TypeError(f"expected a list of channels, not the single text {names!r}")
    return tuple(dict.fromkeys(name.strip(WHITESPACE).lower() for name in names))


@dataclass(frozen=True)
class ChannelPolicy:
    """An allow list and a deny list of channels. Matching ignores case and surrounding whitespace."""

    allowed: tuple[str, ...] = ALLOWED_CHANNELS
    excluded: tuple[str, ...] = EXCLUDED_CHANNELS

    def __post_init__(self) -> None:
        object.__setattr__(self, "allowed", _normalize_channel_names(self.allowed))
        object.__setattr__(self, "excluded", _normalize_channel_names(self.excluded))

    def extended(
        self, *, allow: Iterable[str] = (), exclude: Iterable[str] = ()
    ) -> ChannelPolicy:
        """Return a copy of this policy with additional allowed and excluded channels."""
        return ChannelPolicy(
            self.allowed + _normalize_channel_names(allow),
            self.excluded + _normalize_channel_names(exclude),
        )

    def allows(self, channel: ColumnOrName = "channel") -> Column:
        """Check whether the channel is on the allow list. Null evaluates to false."""
        return coalesce(channel_key(channel).isin(*self.allowed), lit(False))

    def excludes(self, channel: ColumnOrName = "channel") -> Column:
        """Check whether the channel is on the deny list. Null evaluates to false."""
        return coalesce(channel_key(channel).isin(*self.excluded), lit(False))


DEFAULT_POLICY = ChannelPolicy()
