"""Spark jobs that collect, load and report on weather, climate and species data."""

from wildclime.session import build_session
from wildclime.sources.tables import DataFolder
from wildclime.store import Store

__all__ = ["DataFolder", "Store", "build_session"]
