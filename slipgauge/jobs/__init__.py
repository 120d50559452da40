"""Jobs that publish their results as named outputs in an ``output`` directory.

A rerun replaces the previous results. Each output is published atomically, so partial writes are never visible.
"""
