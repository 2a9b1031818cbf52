"""Structured Streaming versions of the jobs that process continuously arriving data.

Each takes a stream and a directory for its checkpoint and outputs, and returns the running query.
Restarting with the same directory resumes from the checkpoint. No watermarks are used: a regrade
or a duplicate can arrive years late and must still be handled correctly.
"""
