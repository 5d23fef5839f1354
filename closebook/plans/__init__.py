"""Idempotent batch jobs. Each reads its inputs, applies the operators and publishes its results."""
