"""Runnable queries and jobs: each reads the project's tables from a folder and composes operators."""
