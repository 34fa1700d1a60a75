"""Reference SQL stating what some jobs return, for checking them with DuckDB.

Each ``sql/<job>.sql`` file is a DuckDB query over the stored tables,
registered as views named after them (``shipment_events``, ``warehouses``,
...), with the job's default parameters.  Tests run the job and the query
over the same data and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
