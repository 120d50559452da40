"""The task-level dataset (one row per task) and the transformations that build it."""
