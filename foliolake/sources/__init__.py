"""Data sources and sinks: tables, raw files, remote services and format parsers."""
