"""Readers and writers: landing text, zones, the JDBC source and metrics topics."""
