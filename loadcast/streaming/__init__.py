"""Incremental and streaming upkeep of the hourly panel."""
