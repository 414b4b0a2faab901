"""Structured Streaming jobs.

Each job watches a table or folder for new files and incrementally updates the tables in its
``output_dir``. By default it processes all available data and returns the resulting table; if
``Pace.interval`` is set, it keeps running. When restarted with the same ``output_dir``,
it resumes from its checkpoint. No job sets a watermark, because ratings may arrive years late and
must still be processed.
"""
