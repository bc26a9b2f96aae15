"""Ingestion and engagement analysis of channels, videos and comments from saved video API responses.

Any record may have been fetched more than once. Deduplication keeps the latest version as is, without filling
missing fields from older versions. Analyses group videos by ``channel_title``, with null as a separate group.
"""
