"""Resolve effective privileges from role inheritance and grants on schemas and databases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array

from ledgerloom.operators.graphs import find_cycles, find_reachable_nodes
from ledgerloom.operators.joins import (
    many_to_many_join,
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from ledgerloom.sources.scratch import materialize, materialize_all

ALL_PRIVILEGES = "ALL PRIVILEGES"

_PRIVILEGE_COLUMNS = ("privilege_name", "object_kind", "object_name")
# Users with at most this many roles are grouped by role set. The rest are evaluated individually.
_MOST_ROLES_COMPARED = 256


def role_closure(user_roles: DataFrame, role_edges: DataFrame) -> DataFrame:
    """Return each user's direct and inherited roles, with the shortest path length in `hops`.

    The graph is traversed once per granted role, not once per user.
    """
    return (
        user_roles.selectExpr("user_name", "role_name AS source")
        .join(_find_inherited_roles(user_roles, role_edges), "source")
        .groupBy("user_name", col("node").alias("role_name"))
        .agg(F.min("hops").alias("hops"))
    )


def redundant_role_grants(user_roles: DataFrame, role_edges: DataFrame) -> DataFrame:
    """Find direct grants of roles that the user also inherits through another role, `implied_by`.

    All returned grants can be revoked together without any user losing a role. To guarantee this,
    when two granted roles inherit each other, only the one whose name sorts last is returned.
    """
    paths = (
        _find_inherited_roles(user_roles, role_edges)
        .filter("source != node")
        .select("source", "node")
    )
    reverse_paths = paths.filter("source < node").selectExpr(
        "node AS source", "source AS node"
    )
    implied_roles = paths.join(reverse_paths, ["source", "node"], "left_anti")
    return (
        user_roles.selectExpr("user_name", "role_name AS source")
        .join(implied_roles.withColumnRenamed("node", "role_name"), "source")
        .join(user_roles, ["user_name", "role_name"], "left_semi")
        .groupBy("user_name", "role_name")
        .agg(F.min("source").alias("implied_by"))
    )


def role_cycles(role_edges: DataFrame) -> DataFrame:
    """Find roles in inheritance cycles, with each cycle's size and smallest role name."""
    members = find_cycles(role_edges.toDF("src", "dst"))
    cycles = members.groupBy("circle").agg(
        F.min("node").alias("circle_name"), count("*").alias("circle_size")
    )
    return lookup_join(members, cycles, "circle").selectExpr(
        "node AS role_name", "circle_name", "circle_size"
    )


def role_privileges(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Expand each role's direct grants into per-object privileges.

    `OBJECT` and `ALL` grants cover existing objects; `FUTURE` grants cover objects created later.
    """
    targets = objects.selectExpr(
        "object_kind",
        "object_name",
        "created_seq",
        "stack(2, true, object_name, false, parent_name) AS (by_name, target_name)",
    )
    return (
        grants.selectExpr("*", "grant_scope = 'OBJECT' AS by_name")
        .join(targets, ["object_kind", "by_name", "target_name"])
        .filter("""grant_scope IN ('OBJECT', 'ALL') AND created_seq < last_seq
               OR grant_scope = 'FUTURE' AND created_seq > first_seq""")
        .select("role_name", *_PRIVILEGE_COLUMNS)
        .distinct()
    )


def effective_privileges(
    closure: DataFrame, grants: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return each user's privileges on each object, across direct and inherited roles."""
    joined = many_to_many_join(
        closure, materialize(role_privileges(grants, objects)), "role_name"
    )
    return joined.select("user_name", *_PRIVILEGE_COLUMNS).distinct()


def table_readers(
    closure: DataFrame, grants: DataFrame, objects: DataFrame
) -> DataFrame:
    """Count users with `SELECT` per table, and how many have `USAGE` on its schema and database.

    Users with the same roles have the same privileges, so only one representative is evaluated. A
    table readable by everyone then needs one row per role set instead of one per user.
    """
    required = expr("""CASE WHEN object_kind = 'TABLE' THEN 'SELECT'
                WHEN object_kind IN ('SCHEMA', 'DATABASE') THEN 'USAGE' END""")
    is_read_grant = required.isNotNull() & col("privilege_name").isin(
        required, ALL_PRIVILEGES
    )
    read_grants = grants.filter(is_read_grant).withColumn("privilege_name", required)

    def select_objects(kind: str, name_alias: str, parent_alias: str) -> DataFrame:
        filtered = objects.filter(col("object_kind") == kind)
        return filtered.selectExpr(
            f"object_name AS {name_alias}", f"parent_name AS {parent_alias}"
        )

    schemas = select_objects("SCHEMA", "schema_name", "database_name")
    memberships, privileges, tables = materialize_all(
        null_safe_semi_join(
            closure.select("user_name", "role_name"),
            read_grants.select("role_name").distinct(),
        ),
        role_privileges(read_grants, objects),
        select_objects("TABLE", "table_name", "schema_name").join(
            schemas, "schema_name", "left"
        ),
    )
    joined = many_to_many_join(
        _select_representative_users(memberships), privileges, "role_name"
    )
    user_privileges = materialize(joined.drop("role_name").distinct())

    def select_grantees(kind: str) -> DataFrame:
        return user_privileges.filter(col("object_kind") == kind.upper()).selectExpr(
            "user_name", f"object_name AS {kind}_name", f"users AS on_{kind}"
        )

    return (
        select_grantees("table")
        .join(tables, "table_name")
        .join(select_grantees("schema"), ["user_name", "schema_name"], "left")
        .join(select_grantees("database"), ["user_name", "database_name"], "left")
        .unionByName(tables, allowMissingColumns=True)
        .groupBy("table_name", "schema_name", "database_name")
        .agg(
            expr("sum(nvl(on_table, 0)) AS granted_users"),
            expr(
                "sum(IF(on_schema > 0 AND on_database > 0, on_table, 0)) AS reading_users"
            ),
        )
        .selectExpr("*", "granted_users - reading_users AS blocked_users")
    )


def _find_inherited_roles(user_roles: DataFrame, role_edges: DataFrame) -> DataFrame:
    """Return `source, node, hops` for the roles reachable from each role granted to a user."""
    sources = user_roles.selectExpr("role_name AS source").distinct()
    return find_reachable_nodes(role_edges.toDF("src", "dst"), sources)


def _select_representative_users(memberships: DataFrame) -> DataFrame:
    """Return `user_name, role_name, users` for one user per role set; `users` is the group size."""
    outliers = (
        memberships.groupBy("user_name")
        .count()
        .filter(f"count > {_MOST_ROLES_COMPARED}")
    )
    outlier_roles = lookup_join(memberships, outliers, "user_name").selectExpr(
        "user_name", "role_name", "1L AS users"
    )
    return (
        null_safe_anti_join(memberships, outliers.select("user_name"))
        .groupBy("user_name")
        .agg(sort_array(collect_list("role_name")).alias("roles"))
        .groupBy("roles")
        .agg(F.min("user_name").alias("user_name"), count("*").alias("users"))
        .selectExpr("user_name", "explode(roles) AS role_name", "users")
        .union(outlier_roles)
    )
