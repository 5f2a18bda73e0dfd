"""Every report of the library by name, for the tests."""

from tallyweave.reports import REPORTS

__all__ = ["REPORTS"]
