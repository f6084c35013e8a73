"""Restartable batch jobs that read from and write to a warehouse and report their results."""
