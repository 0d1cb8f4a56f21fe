"""Reading the operational tables and writing result stores."""

from parcelflow.sources.tables import read_table, Tables

__all__ = ["read_table", "Tables"]
