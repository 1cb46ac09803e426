"""Build object and grant tables from a `CREATE`/`GRANT` statement log. Access is not enforced."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, translate

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.summaries import union_with_label


def objects(statements: DataFrame) -> DataFrame:
    """Return one row per object, with the parent and `seq` of its first `CREATE` statement."""
    return (
        statements.filter("verb = 'CREATE'")
        .groupBy("object_kind", "object_name")
        .agg(
            min_by("parent_name", "seq").alias("parent_name"),
            F.min("seq").alias("created_seq"),
        )
    )


def user_roles(statements: DataFrame) -> DataFrame:
    """Return each user's directly granted roles, with the first grant time and statement count."""
    return (
        _filter_role_grants(statements, "USER")
        .groupBy(
            col("grantee_name").alias("user_name"),
            col("object_name").alias("role_name"),
        )
        .agg(
            F.min("seq").alias("granted_seq"),
            min_by("ts", "seq").alias("granted_at"),
            count("*").alias("statement_count"),
        )
    )


def role_edges(statements: DataFrame) -> DataFrame:
    """Return the distinct edges of the role inheritance graph, from `role_name` to `inherits`."""
    grants = _filter_role_grants(statements, "ROLE")
    return grants.selectExpr(
        "grantee_name AS role_name", "object_name AS inherits"
    ).distinct()


def privilege_grants(statements: DataFrame) -> DataFrame:
    """Return the privileges granted to roles, with the first and last `seq` of each grant.

    `target_name` is the object itself for scope `OBJECT`, and its parent for `ALL` and `FUTURE`.
    """
    return (
        statements.filter("verb = 'GRANT_PRIVILEGE' AND grantee_kind = 'ROLE'")
        .dropna(subset=["grantee_name", "privilege_name"])
        .withColumnsRenamed({"grantee_name": "role_name", "object_name": "target_name"})
        .groupBy(
            "role_name", "privilege_name", "grant_scope", "object_kind", "target_name"
        )
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    )


def user_grants(
    direct_grants: DataFrame, user: str | None = None, role_like: str | None = None
) -> DataFrame:
    """Filter the output of `user_roles` by user and/or a case-insensitive role LIKE pattern."""
    if user is not None:
        direct_grants = direct_grants.filter(col("user_name") == user)
    if role_like is not None:
        direct_grants = direct_grants.filter(col("role_name").ilike(role_like))
    return direct_grants


def role_listing(
    statements: DataFrame, like: str = "%", only_matching: bool = False
) -> DataFrame:
    """List created roles, even unassigned ones, with direct grant counts and a LIKE match flag.

    Matching is case-insensitive for ASCII letters only.
    """
    roles = (
        statements.filter("verb = 'CREATE' AND object_kind = 'ROLE'")
        .groupBy(col("object_name").alias("role_name"))
        .agg(min_by("ts", "seq").alias("created_at"))
    )
    edges = role_edges(statements)
    role_refs = {
        "assigned_to_users": user_roles(statements).select("role_name"),
        "granted_to_roles": edges.selectExpr("inherits AS role_name"),
        "granted_roles": edges.select("role_name"),
    }
    count_exprs = (count_if(col("mention") == name).alias(name) for name in role_refs)
    counts = (
        union_with_label(role_refs, "mention").groupBy("role_name").agg(*count_exprs)
    )
    name, pattern = (
        translate(text, ascii_uppercase, ascii_lowercase)
        for text in ("role_name", lit(like))
    )
    listing = roles.join(counts, "role_name", "left").fillna(0, list(role_refs))
    listing = listing.withColumn("matches_pattern", F.like(name, pattern))
    return listing.filter("matches_pattern") if only_matching else listing


def dangling_grants(statements: DataFrame) -> DataFrame:
    """Find objects and grantees that did not exist when a grant referenced them.

    These indicate typos or out-of-order statements. `created_seq` is null if never created.
    """
    parent_kind = (
        "CASE object_kind WHEN 'TABLE' THEN 'SCHEMA' WHEN 'SCHEMA' THEN 'DATABASE' END"
    )
    target_kind = f"""IF(verb = 'GRANT_PRIVILEGE' AND grant_scope IN ('ALL', 'FUTURE'),
                         {parent_kind}, object_kind)"""
    references = (
        statements.filter("verb IN ('GRANT_ROLE', 'GRANT_PRIVILEGE')")
        .selectExpr(
            "seq",
            f"""stack(2, 'OBJECT', {target_kind}, object_name,
                         'GRANTEE', grantee_kind, grantee_name)
                AS (named_as, object_kind, object_name)""",
        )
        .dropna()
    )
    join_key_sql = "struct(object_kind, object_name) AS object"
    created_objects = objects(statements).selectExpr(join_key_sql, "created_seq")
    return (
        lookup_join(
            references.selectExpr("*", join_key_sql), created_objects, "object", "left"
        )
        .filter("created_seq IS NULL OR created_seq > seq")
        .drop("object")
    )


def _filter_role_grants(statements: DataFrame, grantee_kind: str) -> DataFrame:
    return statements.filter(
        f"verb = 'GRANT_ROLE' AND grantee_kind = '{grantee_kind}' AND grantee_name IS NOT NULL"
    )
