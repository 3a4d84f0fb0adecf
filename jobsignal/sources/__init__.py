"""Readers for the raw job-board feeds and their lookups."""

from .feeds import Feeds, read_feeds, read_table

__all__ = ["Feeds", "read_feeds", "read_table"]
