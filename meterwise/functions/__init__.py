"""Shared column expressions used across the reports."""
