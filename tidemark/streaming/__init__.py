"""Structured Streaming jobs over an arriving change log."""

from tidemark.streaming.changelog_stream import BatchMergeStream, HistoryStream, ProfileStream, SilverStream

__all__ = ["BatchMergeStream", "HistoryStream", "ProfileStream", "SilverStream"]
