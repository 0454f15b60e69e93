"""Change data capture (CDC) operators for upserts and deletes, possibly unordered or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from forkcast.operators.joins import broadcast_if_small, lookup_join
from forkcast.operators.materialize import materialize, project
from forkcast.operators.ranking import first_per_group


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key by ``changed_at``, breaking ties by highest ``change_id``."""
    return first_per_group(changes, [key], [desc("changed_at"), desc("change_id")])


def filter_newer_changes(
    latest_changes: DataFrame, applied: DataFrame, key: str
) -> DataFrame:
    """Keep changes that are newer than the one already applied to their key, if any."""
    version_sql = "struct(changed_at, change_id)"
    joined = latest_changes.join(
        applied.selectExpr(key, f"{version_sql} AS _applied"), key, "left"
    )
    return joined.filter(f"_applied IS NULL OR {version_sql} > _applied").drop(
        "_applied"
    )


def apply_changes(
    target: DataFrame, latest_changes: DataFrame, key: str, unique: bool = False
) -> DataFrame:
    """Apply each key's latest upsert or delete, replacing or removing all rows with that key.

    Set ``unique`` if the target's keys are unique to avoid recomputing it for skew detection.
    """
    latest_changes = materialize(latest_changes)
    if unique:
        unchanged = target.join(
            broadcast_if_small(project(latest_changes, key)), key, "anti"
        )
    else:
        unchanged = lookup_join(target, latest_changes, [key], "anti")
    return (
        latest_changes.filter("NOT is_deleted")
        .select(*target.columns)
        .unionByName(unchanged)
    )
