"""Streaming jobs that incrementally update an output table as files arrive in a raw table's directory.

Each call processes the files added since the last call with the same ``output_dir``, then returns the
table. An interrupted call neither loses nor duplicates data: Spark replays the unfinished micro-batch, and
the table skips any batch it has already committed.

No watermarks are used. Duplicates and late rows may arrive months apart and must still be counted exactly
once, so state never expires; it is kept on disk in RocksDB rather than on the executor heap.
"""
