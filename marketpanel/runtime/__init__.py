"""Runtime utilities for shared storage, scratch tables and concurrent job execution."""
