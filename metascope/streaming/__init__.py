"""Streaming variants of the searches."""

from metascope.streaming.search_stream import matching_stream, start_attribute_search_stream

__all__ = ["matching_stream", "start_attribute_search_stream"]
