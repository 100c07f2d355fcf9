"""Batch jobs that run plans, validate the results and commit them to a layer."""
