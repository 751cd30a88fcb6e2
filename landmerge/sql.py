"""Reference SQL for the queries whose result plain SQL can state.

Each statement runs in DuckDB over the tables registered as views under
their own names; the test suite runs them and compares with the Spark jobs.
"""

from landmerge.operators import events, reports

ALL = {
    "load_summary": reports.LOAD_SUMMARY_SQL,
    "file_profile": reports.FILE_PROFILE_SQL,
    "preview_first_keys": reports.PREVIEW_FIRST_KEYS_SQL,
    "key_lookup": reports.KEY_LOOKUP_SQL,
    "rows_from_file": reports.ROWS_FROM_LARGEST_FILE_SQL,
    "target_duplicate_keys": reports.DUPLICATE_KEYS_SQL,
    "key_variant_groups": reports.KEY_VARIANT_GROUPS_SQL,
    "decode_arrivals": events.DECODE_ARRIVALS_SQL,
    "route_arrivals": events.ROUTE_ARRIVALS_SQL,
    "repeated_deliveries": events.REPEATED_DELIVERIES_SQL,
    "reuploaded_objects": events.REUPLOADED_OBJECTS_SQL,
    "stale_generation_arrivals": events.STALE_GENERATION_ARRIVALS_SQL,
    "missed_objects": events.MISSED_OBJECTS_SQL,
    "late_arrivals": events.LATE_ARRIVALS_SQL,
}
