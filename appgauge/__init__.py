"""Product analytics and experiment analysis for an app with a news feed and a messenger."""

from appgauge.parameters import Arms, Period, Semantics
from appgauge.session import build_session
from appgauge.sources.tables import Sources

__all__ = ["Arms", "Period", "Semantics", "Sources", "build_session"]
