"""Idempotent batch jobs. Reruns never write duplicates, even after an interruption."""
