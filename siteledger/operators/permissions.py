"""Entitlement report: the permissions each user holds as of a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FULL_ADMIN = "ADMIN_TUDO"


def effective_permissions(users: DataFrame, role_grants: DataFrame, user_grants: DataFrame, catalog: DataFrame,
                          as_of) -> DataFrame:
    """Role grants plus personal grants minus personal revocations, ignoring expired or inactive
    entries; a user whose full-admin permission is not revoked gets every catalogued permission
    that is not revoked either.

    ``users``: user_id, role, active; ``role_grants``: role, permission; ``user_grants``:
    user_id, permission, kind (grant or revoke), expires_at, active; ``catalog``: permission.
    """
    now = F.to_timestamp_ntz(F.lit(str(as_of)))
    live_users = users.where(F.coalesce(F.col("active"), F.lit(True)))
    live = user_grants.where(
        F.coalesce(F.col("active"), F.lit(True)) & (F.col("expires_at").isNull() | (F.col("expires_at") > now))
    ).withColumn("kind", F.lower(F.trim("kind")))
    from_role = live_users.join(role_grants, "role").select("user_id", "permission", F.lit("role").alias("source"))
    personal = live.where(F.col("kind") == "grant").select("user_id", "permission", F.lit("grant").alias("source"))
    revoked = live.where(F.col("kind") == "revoke").select("user_id", "permission").distinct()
    held = from_role.unionByName(personal).join(revoked, ["user_id", "permission"], "left_anti")
    admins = held.where(F.col("permission") == FULL_ADMIN).select("user_id").distinct()
    # Every catalogued permission for full admins: the catalogue is a small dimension, read as
    # one array and exploded per admin.
    all_permissions = catalog.agg(F.collect_set("permission")).scalar()
    expanded = admins.select("user_id", F.explode(all_permissions).alias("permission"), F.lit("admin").alias("source"))
    granted = held.unionByName(expanded).join(live_users.select("user_id"), "user_id")
    kept = granted.join(revoked, ["user_id", "permission"], "left_anti")
    return kept.groupBy("user_id", "permission").agg(F.sort_array(F.collect_set("source")).alias("sources"))
