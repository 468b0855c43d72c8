"""Readers for the log, profile and export tables, plus output writers."""
