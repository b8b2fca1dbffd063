"""Reusable distributed query patterns: lookups, row numbering and lineage truncation."""
