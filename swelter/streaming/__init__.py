"""Structured Streaming jobs.

Each ``start_*`` function takes an input stream, its sinks and a :class:`~swelter.streaming.runner.Run`,
and returns the running query. Each ``stream_*`` function runs such a job over all available data in a
warehouse folder's table and returns the stored result; with a trigger interval (``every``) it keeps running instead.
Calling it again with the same ``output`` resumes from the last checkpoint.
"""
