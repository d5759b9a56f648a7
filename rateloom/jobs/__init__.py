"""Batch jobs that write output. Each takes its inputs and destinations as arguments."""
