"""Reusable DataFrame building blocks shared by the jobs in :mod:`quilha.plans`."""
