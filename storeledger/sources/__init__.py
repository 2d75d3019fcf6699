"""Readers for landed tables, feeds, sheets and hand-kept lists."""
