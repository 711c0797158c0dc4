"""Spark jobs for electric-fleet telemetry and keyed form documents."""

from fleetfolio.session import build_session, configure

__all__ = ["build_session", "configure"]
