"""Incremental jobs on Structured Streaming: each arriving file is processed once.

Progress lives in the stream's checkpoint, never in the input folder: input
files are not moved or deleted. Every micro-batch writes its outputs into its
own ``batch_id=<n>`` partition with overwrite, so a batch replayed after a
failure replaces what it wrote before instead of duplicating it.
"""
