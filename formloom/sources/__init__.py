"""Readers and writers for releases, snapshots, delimited text and the shared scratch directory."""
