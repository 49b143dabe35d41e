"""Readers for the care and provider feeds, always with a declared schema."""

from carelens.sources.schemas import SCHEMAS
from carelens.sources.tables import Feeds, read_feed, stream_feed

__all__ = ["SCHEMAS", "Feeds", "read_feed", "stream_feed"]
