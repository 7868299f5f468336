"""Readers for the landed feed tables and raw payloads."""
