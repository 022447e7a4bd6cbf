"""Readers and writers: landed record tables, API pages, Bronze JSON Lines, snapshots and the catalog."""
