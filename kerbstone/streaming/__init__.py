"""Structured Streaming jobs: land, deduplicate, load and report tickets as files arrive.

Each job keeps a checkpoint, so a stopped query restarts where it left off. Jobs
whose result must be exact across restarts write each micro-batch idempotently
(a batch replayed after a failure overwrites its own output and nothing else).
"""
