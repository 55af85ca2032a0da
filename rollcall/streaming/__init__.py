"""Structured Streaming jobs over captures as they land.

Captures arrive as an append-only stream of files, in any order. Each job
runs ``foreachBatch`` and adds the batch's rows to stored tables under the
batch's number (see ``rollcall.sources.stores``). The stream's checkpoint
records which files were processed, so a restart resumes without loss, and
a replayed batch replaces only what it added before.
"""
