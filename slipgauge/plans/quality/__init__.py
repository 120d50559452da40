"""Data profiling and quality audits of the source tables. Issues are reported and counted, never repaired."""
