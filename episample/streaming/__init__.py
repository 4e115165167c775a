"""Incremental jobs: the batch operators run over tables that arrive as streams of files."""
