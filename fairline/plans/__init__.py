"""Batch jobs. Each reads stored inputs, applies operators and overwrites its stored output."""
