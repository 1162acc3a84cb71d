"""Writers: tab-separated report files and snapshot tables."""

from tradestat.sinks.reports import read_report_lines, write_report
from tradestat.sinks.tables import new_snapshot_id, read_snapshot, write_snapshot

__all__ = ["read_report_lines", "write_report", "new_snapshot_id", "read_snapshot", "write_snapshot"]
