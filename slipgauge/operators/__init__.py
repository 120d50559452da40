"""Generic DataFrame operators with no task-specific logic.

Column names are parsed as SQL identifiers, so names containing spaces or dots must be quoted with backticks.
"""
