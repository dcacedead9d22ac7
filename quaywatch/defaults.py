"""Defaults for the current time and user, which jobs would otherwise read from the environment.

Jobs never read the wall clock, which keeps them deterministic. The CLI passes in the current time.
"""

from datetime import datetime

NOW = datetime(2026, 4, 1, 12)
USER = "scheduler"
