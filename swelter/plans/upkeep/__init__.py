"""Warehouse maintenance: dimensions, rollups, repairs and file layout."""
