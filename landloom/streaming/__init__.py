"""Structured Streaming jobs that incrementally update an output folder as new input arrives."""
