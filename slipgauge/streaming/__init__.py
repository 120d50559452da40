"""Structured Streaming jobs that update results incrementally as new files arrive.

A ``maintain_*`` function takes any stream with the source table's schema and returns the running query. A
``stream_*`` function runs it on a table in a source folder, processes all available data and returns the result.
Results are independent of arrival order and micro-batch boundaries, and a stopped job resumes from its output
folder. Duplicates and late rows can arrive after any delay, so there are no watermarks and state is stored on disk.
"""
