"""Batch jobs. Each ``*_sql`` module holds the reference SQL for the matching job module."""
