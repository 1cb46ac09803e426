"""Access control job that builds the object, role and grant tables from the statement log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.access import grants
from ledgerloom.sources.warehouse import Warehouse

OBJECTS = "access.objects"
USER_ROLES = "access.user_roles"
ROLE_EDGES = "access.role_edges"
PRIVILEGE_GRANTS = "access.privilege_grants"


def run_access_setup(warehouse: Warehouse, statements: DataFrame) -> None:
    """Rebuild the access tables from the full log. The full refresh makes this job idempotent."""
    with warehouse.run() as run:
        run.replace(OBJECTS, grants.objects(statements))
        run.replace(USER_ROLES, grants.user_roles(statements))
        run.replace(ROLE_EDGES, grants.role_edges(statements))
        run.replace(PRIVILEGE_GRANTS, grants.privilege_grants(statements))
