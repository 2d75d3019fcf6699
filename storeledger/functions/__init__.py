"""Reusable column expressions (text, money, ids, dates, style keys)."""
