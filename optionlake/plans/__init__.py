"""Runnable jobs and reports over a landing folder."""
