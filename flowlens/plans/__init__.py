"""Preparation presets and the named jobs over a folder of tables."""
