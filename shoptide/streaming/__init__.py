"""Structured Streaming forms of the warehouse jobs.

Topics are folders of Parquet files (``msg_id, msg_time, payload``).  Each
hop is one checkpointed query: restarting it with the same checkpoint
resumes where it stopped, and the file sink commits each micro-batch once.
"""
