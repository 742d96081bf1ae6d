"""Warehouse reports for researchers and lab managers."""
