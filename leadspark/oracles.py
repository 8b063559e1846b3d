"""Reference SQL (DuckDB dialect) for queries whose result can be stated plainly.

Each statement reads the landed tables as views named after them and is written
the plain way (join, then rank), independent of the Spark plans, so comparing the
two checks the plans. The statements live as ``.sql`` files beside the code of
the query they state.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent

ORACLE_FILES = {
    "booking_current": _HERE / "sources" / "sql" / "booking_current.sql",
    "card_current": _HERE / "sources" / "sql" / "card_current.sql",
    "speed_to_lead": _HERE / "plans" / "sql" / "speed_to_lead.sql",
    "calendar_days": _HERE / "plans" / "sql" / "calendar_days.sql",
}

ORACLE_SQL: dict[str, str] = {name: path.read_text() for name, path in ORACLE_FILES.items()}
