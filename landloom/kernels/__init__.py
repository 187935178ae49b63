"""Small NumPy routines that operators run on one Arrow batch or one bounded group at a time."""
