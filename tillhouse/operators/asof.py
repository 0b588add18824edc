"""As-of join: match each event to the version in effect at the event time."""

from pyspark.sql import DataFrame

from tillhouse.operators.ordering import with_running_values


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str
) -> DataFrame:
    """Join each event to the latest version of its key at or before `event_time`.

    Version columns are null if there is no match. `versions` must have at most one row per key and time. Null times
    sort first, so a version with a null time is the key's default, including for events with a null time.

    Events and versions are sorted into one timeline, and the versions are forward-filled.
    A range join would compare every event of a hot key with every one of its versions.
    """
    version_columns = [name for name in versions.columns if name != key]
    version_rows = versions.dropna(subset=[key]).selectExpr(
        key,
        f"{version_time} AS _time",
        "false AS _is_event",
        f"struct({', '.join(version_columns)}) AS _version",
    )
    # Salting lets many events with the same key and time be split across range partitions.
    event_rows = events.selectExpr(
        "*", f"{event_time} AS _time", "true AS _is_event", "hash(*) AS _salt"
    )
    timeline = event_rows.unionByName(version_rows, allowMissingColumns=True)
    filled = with_running_values(
        timeline,
        [key],
        ["_time", "_is_event", "_salt"],
        previous={"_current": "_version"},
    )
    return filled.filter("_is_event").selectExpr(*events.columns, "_current.*")
