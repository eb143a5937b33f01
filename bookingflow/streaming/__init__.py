"""Structured Streaming jobs over the change log, air bookings and arriving export files.

Results are kept as keyed tables that are upserted batch by batch. State lives
in the streaming checkpoint, so a restart resumes where the last committed batch
ended, and every batch's output is written to a folder named after its batch id,
so a replayed batch overwrites its own output instead of adding to it.
"""
