"""Helpers for writing page text in tests."""

from __future__ import annotations


def page(spec: str) -> str:
    """Page text from a compact spec where '|' and line breaks both end a line."""
    return spec.strip("\n").replace("|", "\n")
