"""Tiered member address lists and inbound mail triage on Apache Spark."""

from tiermail.settings import Settings

__all__ = ["Settings"]
