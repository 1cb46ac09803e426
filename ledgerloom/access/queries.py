"""Predefined access control queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.access import grants, rights
from ledgerloom.plans import access_setup as job
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse


def _read_statements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_statements")


def _load_privilege_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    log = _read_statements(spark, folder)
    return (
        role_closure(spark, folder),
        grants.privilege_grants(log),
        grants.objects(log),
    )


def access_setup(
    spark: SparkSession,
    folder: str,
    user: str | None = None,
    role_like: str | None = None,
) -> DataFrame:
    """Run the access job and return the direct role grants it writes, optionally filtered."""
    warehouse = Warehouse.temporary(spark)
    job.run_access_setup(warehouse, _read_statements(spark, folder))
    return grants.user_grants(warehouse.read(job.USER_ROLES), user, role_like)


def user_grants(
    spark: SparkSession,
    folder: str,
    user: str | None = None,
    role_like: str | None = None,
) -> DataFrame:
    """Return the direct role grants from the statement log, optionally filtered."""
    return grants.user_grants(
        grants.user_roles(_read_statements(spark, folder)), user, role_like
    )


def role_listing(
    spark: SparkSession, folder: str, like: str = "%_admin", only_matching: bool = False
) -> DataFrame:
    """List each role with its direct grant counts and whether its name matches a LIKE pattern."""
    return grants.role_listing(_read_statements(spark, folder), like, only_matching)


def role_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's direct and inherited roles."""
    log = _read_statements(spark, folder)
    return rights.role_closure(grants.user_roles(log), grants.role_edges(log))


def role_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find roles that are part of an inheritance cycle."""
    return rights.role_cycles(grants.role_edges(_read_statements(spark, folder)))


def effective_privileges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's effective privileges on each object."""
    return rights.effective_privileges(*_load_privilege_inputs(spark, folder))


def table_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who can read each table and those blocked only by missing `USAGE`."""
    return rights.table_readers(*_load_privilege_inputs(spark, folder))


def dangling_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Find grants that reference an object, role or user that did not exist at grant time."""
    return grants.dangling_grants(_read_statements(spark, folder))


def redundant_role_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Find direct role grants that can be revoked without changing any user's effective roles."""
    log = _read_statements(spark, folder)
    return rights.redundant_role_grants(grants.user_roles(log), grants.role_edges(log))
