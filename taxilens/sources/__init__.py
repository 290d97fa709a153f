"""Readers and writers for trip tables, CSV exports and live line feeds."""
