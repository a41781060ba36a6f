"""Small numpy routines that run on executors, on one series or one bounded block at a time."""
