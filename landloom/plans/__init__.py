"""Batch jobs that chain operators from an input to a published output folder."""
