"""Streaming jobs that update tables incrementally as log files arrive.

A job starts from the tables at ``source`` and commits each micro-batch to ``target``. It also
stores its checkpoint there, so a rerun resumes where it stopped. ``arrivals`` configures the file
source. If it is omitted, the logs stored at ``source`` are replayed in several micro-batches.
"""

from threadmill.streaming.arrivals import Arrivals

__all__ = ["Arrivals"]
