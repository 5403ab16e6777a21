"""Batch jobs that orchestrate operators and models and write their results to a warehouse."""
