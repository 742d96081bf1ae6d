"""Batch jobs that validate the plans' rows and publish them to a target."""
