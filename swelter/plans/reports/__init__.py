"""Queries for the report page: locations, history, current conditions and mean charts."""
