"""Readers for the landed tables and raw text payloads (CSV lines, JSON bodies)."""
