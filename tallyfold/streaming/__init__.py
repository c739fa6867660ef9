"""Streaming jobs that incrementally update a result table as files arrive in a directory.

Each job processes the available files, updates its result and returns it; with ``every`` it keeps
running at that trigger interval instead. Rerunning with the same ``output`` resumes from the
checkpoint without losing or double-counting rows. Late data is never dropped, so there are no
watermarks and state is retained per key. On a cluster, state is stored in RocksDB unless the
session configures another state store.
"""
