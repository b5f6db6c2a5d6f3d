"""Trade analytics on Spark.

Raw trade facts (exits, setup checks, regime readings, order diagnostics,
stop/target changes, open/close events, quote snapshots, back-test exports and
model review answers) are validated into accepted and quarantined rows, folded
into current-state tables and turned into daily, weekly, profile, drift and
review-evidence reports, all as set-based DataFrame jobs.
"""

__all__ = ["session"]
