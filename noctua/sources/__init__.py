"""Readers and writers for places, light scenes and reports."""
