"""Ingestion and analysis of chat-community activity on Apache Spark."""

from musterbook.session import build_session
from musterbook.settings import use_settings
from musterbook.sources.selection import Selection
from musterbook.sources.tables import Tables

__all__ = ["Selection", "Tables", "build_session", "use_settings"]
