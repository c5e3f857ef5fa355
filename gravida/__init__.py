"""Maternal-health analytics on Spark.

Cleans clinical cohort files, scores pregnancy risk by rule and with a gradient-boosted
model, maintains a registry of mothers, appointments and follow-ups, and produces dashboard
reports, worklists, reminder messages and sync extracts, all as DataFrame jobs.
"""

__version__ = "0.1.0"
