"""Completion and timeliness indicators.

These are intended for planning and early intervention. They are unsuitable for ranking individuals because volume,
weight and difficulty vary too much between roles. No report includes employee names.
"""
