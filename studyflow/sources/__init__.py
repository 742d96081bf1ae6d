"""Readers and fetchers for the identity, form and lab feeds."""
