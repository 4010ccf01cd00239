"""Incremental and streaming maintenance of the games table, box lines and reports."""
