"""Streaming versions of the jobs, whose tables converge regardless of row arrival order."""
