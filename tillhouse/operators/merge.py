"""Upserts of incoming rows into stored tables, with database-style surrogate key generation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.constraints import serialize_rejected_records
from tillhouse.operators.ordering import EVERY_ROW, number_rows
from tillhouse.schemas import TableSpec
from tillhouse.scratch import materialize

MAX_BROADCAST_KEYS = 2_000_000


class Changes(NamedTuple):
    inserted: DataFrame
    updated: DataFrame

    def rows(self) -> DataFrame:
        return self.inserted.union(self.updated)


def get_max_key(stored: DataFrame, key: str) -> int:
    """Return the highest stored key, or 0 for an empty table."""
    return stored.selectExpr(f"coalesce(max({key}), 0)").first()[0]


def find_new_rows(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key isn't stored yet, for an insert-only merge."""
    return incoming.join(stored.select(key), key, "left_anti")


def with_generated_keys(
    df: DataFrame,
    key: str,
    last_key: int,
    order_by: Sequence[str] = (),
    dense_up_to: int | None = None,
) -> DataFrame:
    """Assign gapless surrogate keys after `last_key` to rows that passed validation, ordered as in `number_rows`."""
    numbered = number_rows(
        serialize_rejected_records(df), order_by, {key: "reason IS NULL"}, dense_up_to
    ).rows
    return numbered.withColumn(key, F.expr(f"{key} + {last_key}"))


def _join_stored_rows(df: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the stored row with the same natural key as the struct `_stored`, and the upsert `action`."""
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM _stored.{name}" for name in spec.updatable
    )
    action = f"CASE WHEN _stored IS NULL THEN 'inserted' WHEN {has_changed} THEN 'updated' ELSE 'unchanged' END"
    lookup = stored.selectExpr(spec.natural_key, "struct(*) AS _stored")
    return df.join(lookup, spec.natural_key, "left").withColumn(
        "action", F.expr(action)
    )


def find_matching_rows(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key is in `incoming`. Small key sets are broadcast to avoid shuffling `stored`."""
    keys = incoming.select(key)
    return stored.join(
        F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys,
        key,
        "left_semi",
    )


def compute_upsert_changes(
    stored: DataFrame, incoming: DataFrame, spec: TableSpec, last_key: int
) -> Changes:
    """Return the table rows that an upsert inserts or updates.

    `incoming` must have one row per natural key and a `pos` column. A matched row keeps its surrogate key, and only
    its updatable columns are overwritten, even with nulls. New rows get keys after `last_key` in `pos` order,
    so foreign keys in the fact table always refer to the same entity.
    """
    merge_exprs = [
        (
            name
            if name in spec.updatable
            else f"IF(_stored IS NULL, {name}, _stored.{name}) AS {name}"
        )
        for name in spec.columns
        if name != spec.key
    ]
    changes = _join_stored_rows(incoming, stored, spec).filter("action != 'unchanged'")
    changes = materialize(
        changes.selectExpr("pos", f"_stored.{spec.key}", *merge_exprs), "changes"
    )
    updated = changes.filter(f"{spec.key} IS NOT NULL")
    numbered = number_rows(
        changes.filter(f"{spec.key} IS NULL"), ["pos"], {spec.key: EVERY_ROW}
    )
    inserted = numbered.rows.withColumn(spec.key, F.expr(f"{spec.key} + {last_key}"))
    return Changes(inserted.select(*spec.columns), updated.select(*spec.columns))


def upsert(stored: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the full table with the changes from `compute_upsert_changes` applied. No rows are deleted."""
    changes = compute_upsert_changes(
        stored, incoming, spec, get_max_key(stored, spec.key)
    )
    return stored.join(changes.updated, spec.key, "left_anti").unionByName(
        changes.rows()
    )


def with_actions(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Label each row of the upserted table with its `action`: 'inserted', 'updated' or 'unchanged'."""
    return _join_stored_rows(after, before, spec).select(*spec.columns, "action")
