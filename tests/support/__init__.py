"""Test helpers that share no code with the library under test."""
