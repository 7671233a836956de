"""Inputs and outputs: the raw feeds and the Parquet-backed model store."""

from pollbook.sources.feeds import FEEDS, Feeds
from pollbook.sources.store import CampaignStore

__all__ = ["FEEDS", "CampaignStore", "Feeds"]
