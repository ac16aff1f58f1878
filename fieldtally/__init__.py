"""Monthly scorecards and manager reports for a field sales force, computed on Spark."""

from fieldtally.session import build_session
from fieldtally.settings import Period, Settings

__all__ = ["Period", "Settings", "build_session"]
