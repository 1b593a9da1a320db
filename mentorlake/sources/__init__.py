"""Readers for the marketplace's raw inputs and the stored warehouse tables."""

from mentorlake.sources.files import read_events_json, read_users_csv, sniff_json_layout
from mentorlake.sources.store import TableStore
from mentorlake.sources.tables import InputTables

__all__ = ["InputTables", "TableStore", "read_events_json", "read_users_csv", "sniff_json_layout"]
