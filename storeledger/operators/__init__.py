"""Relational building blocks: latest row per key, first in order, components."""
