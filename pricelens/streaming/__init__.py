"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run, in micro-batches of ``files_per_batch``,
and then stops. Its checkpoint and state are stored in ``output``, so the next run resumes from there.
No watermarks are used: fetches can arrive days late, and late data must not be dropped.
"""
