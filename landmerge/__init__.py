"""landmerge: keep a keyed table current from CSV files as they land.

The package reads arrival events and file contents, checks every file against
a declared CSV contract, stamps rows with their load time and source file and
upserts them by key, as a batch job or with Structured Streaming. It also
reports on loads and on the table itself. Every step is a DataFrame plan.
"""

from landmerge.schema import DATA_COLUMNS, KEY, TARGET_COLUMNS, target_schema

__all__ = ["DATA_COLUMNS", "KEY", "TARGET_COLUMNS", "target_schema"]
