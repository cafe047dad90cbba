"""Restartable batch jobs that update an archive, populate a file store or write a report."""
