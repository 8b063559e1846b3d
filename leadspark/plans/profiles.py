"""What landed payloads hold: every field path with its types and how often it is filled."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVALID = "(invalid)"
# The column that tells kinds of payloads apart in each landed table.
KINDS = {
    "crm_raw": "entity_type", "booking_raw": "entity_type", "booking_webhooks": "webhook_event_type", "card_raw": "object_type",
    "checkout_raw": "endpoint", "survey_raw": "entity_type", "meeting_raw": "entity_type", "routing_raw": "entity_type",
}
TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def walk(value: object, path: str, found: dict[str, tuple[set[str], bool]]) -> None:
    """Notes below ``path`` the types and whether anything is filled."""
    if path:
        types, filled = found.get(path, (set(), False))
        found[path] = (types | {TYPES[type(value)]}, filled or (value.strip() != "" if isinstance(value, str) else value not in (None, {}, [])))
    if isinstance(value, dict):
        for key, below in value.items():
            walk(below, f"{path}.{key}" if path else key, found)
    elif isinstance(value, list):
        for below in value:
            walk(below, f"{path}[]", found)


def paths(text: str) -> dict[str, tuple[set[str], bool]]:
    """Each path of a payload with its types, and whether it is filled; only ``INVALID`` if it isn't a JSON object."""
    found: dict[str, tuple[set[str], bool]] = {}
    try:
        value = json.loads(text)
    except (ValueError, RecursionError):
        value = None
    if not isinstance(value, dict):
        return {INVALID: (set(), False)}
    walk(value, "", found)
    return found


def payload_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, kind of payload and field path, over all landed rows.

    Workers count paths within each Arrow batch, so what is shuffled follows the number of paths, not of rows.
    """
    rows = None
    for name, table in tables.items():
        part = table.select(F.lit(name).alias("table_name"), F.col(KINDS[name]).alias("entity_type"), "payload_json", "ingested_at")
        rows = part if rows is None else rows.union(part)

    def count(batches):
        for batch in batches:
            out: dict[tuple, list] = {}
            for table, kind, text, at in batch.itertuples(index=False):
                for path, (types, filled) in paths(text).items():
                    seen = out.setdefault((table, kind, path), [set(), 0, 0, at, at])
                    seen[0] |= types
                    seen[1:] = [seen[1] + 1, seen[2] + filled, min(seen[3], at), max(seen[4], at)]
            yield pd.DataFrame([(*k, sorted(v[0]), *v[1:]) for k, v in out.items()], columns=["table_name", "entity_type", "path", "types", "n", "filled", "first", "last"])

    schema = "table_name string, entity_type string, path string, types array<string>, n long, filled long, first timestamp, last timestamp"
    found = rows.mapInPandas(count, schema).groupBy("table_name", "entity_type", "path").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("json_types"), F.sum("n").alias("rows_with_path"), F.sum("filled").alias("rows_filled"),
        F.min("first").alias("first_ingested_at"), F.max("last").alias("last_ingested_at"))
    sizes = rows.groupBy("table_name", "entity_type").agg(F.count("*").alias("rows"))
    return found.join(F.broadcast(sizes), ["table_name", "entity_type"]).select(  # a row for each kind of payload
        "table_name", "entity_type", "path", "json_types", "rows_with_path", "rows_filled", (F.col("rows_filled") / F.col("rows")).alias("fill_rate"), "first_ingested_at", "last_ingested_at")
