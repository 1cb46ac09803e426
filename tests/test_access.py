"""Tests for access control. All users, roles and objects are synthetic."""

import pytest

from ledgerloom.access import grants, rights
from ledgerloom.plans import access_setup as job
from tests.support import NOW, make_df, rows


def create(kind, name, parent=None):
    return "CREATE", kind, name, parent


def grant_role(role, grantee_kind, grantee):
    return "GRANT_ROLE", "ROLE", role, None, None, None, grantee_kind, grantee


def grant_privilege(role, privilege, scope, kind, target):
    return "GRANT_PRIVILEGE", kind, target, None, scope, privilege, "ROLE", role


def log(*statements):
    return make_df(
        "access_statements", *((seq, NOW, *s) for seq, s in enumerate(statements, 1))
    )


CAMPUS = [
    create("DATABASE", "campus"),
    create("SCHEMA", "courses", "campus"),
    create("TABLE", "early", "courses"),
    grant_privilege("DEAN", "ALL PRIVILEGES", "OBJECT", "DATABASE", "campus"),
    grant_privilege("TUTOR", "USAGE", "OBJECT", "SCHEMA", "courses"),
    grant_privilege("TUTOR", "SELECT", "ALL", "TABLE", "courses"),
    grant_privilege("DEAN", "SELECT", "FUTURE", "TABLE", "courses"),
    grant_privilege("TUTOR", "INSERT", "OBJECT", "TABLE", "late"),
    create("TABLE", "late", "courses"),
    grant_role("DEAN", "USER", "dana"),
    grant_role("TUTOR", "USER", "tom"),
    grant_role("TUTOR", "ROLE", "DEAN"),
    grant_role("DEAN", "USER", "dana"),
]


def test_access_setup_is_idempotent_and_user_grants_can_be_filtered(warehouse):
    for _ in range(2):
        job.run_access_setup(warehouse, log(*CAMPUS))
    user_roles = warehouse.read(job.USER_ROLES)
    assert rows(user_roles) == [
        ("dana", "DEAN", 10, NOW, 2),
        ("tom", "TUTOR", 11, NOW, 1),
    ]
    assert rows(grants.user_grants(user_roles, user="dana"), "role_name") == [("DEAN",)]
    assert rows(grants.user_grants(user_roles, role_like="tu%"), "user_name") == [
        ("tom",)
    ]


def test_effective_privileges_respect_role_inheritance_and_grant_order(spark):
    statements = log(*CAMPUS)
    closure = rights.role_closure(
        grants.user_roles(statements), grants.role_edges(statements)
    )
    inputs = closure, grants.privilege_grants(statements), grants.objects(statements)

    assert rows(closure) == [
        ("dana", "DEAN", 0),
        ("dana", "TUTOR", 1),
        ("tom", "TUTOR", 0),
    ]
    table_privileges = rights.effective_privileges(*inputs).filter(
        "object_kind = 'TABLE'"
    )
    assert rows(table_privileges, "user_name", "privilege_name", "object_name") == [
        ("dana", "SELECT", "early"),
        ("dana", "SELECT", "late"),
        ("tom", "SELECT", "early"),
    ]
    assert rows(rights.table_readers(*inputs)) == [
        ("early", "courses", "campus", 2, 1, 1),
        ("late", "courses", "campus", 1, 1, 0),
    ]


@pytest.mark.parametrize("most_roles_compared", [1, 256])
def test_users_with_the_same_roles_all_count_as_readers(
    spark, monkeypatch, most_roles_compared
):
    monkeypatch.setattr(rights, "_MOST_ROLES_COMPARED", most_roles_compared)
    user_roles = [(f"tutor{n}", "TUTOR") for n in range(3)]
    user_roles += [(f"dean{n}", role) for n in range(2) for role in ("DEAN", "TUTOR")]
    closure = make_df("user_name string, role_name string", *user_roles)
    statements = log(*CAMPUS)
    inputs = grants.privilege_grants(statements), grants.objects(statements)
    assert rows(rights.table_readers(closure, *inputs)) == [
        ("early", "courses", "campus", 5, 2, 3),
        ("late", "courses", "campus", 2, 2, 0),
    ]


def test_grant_is_dangling_when_object_or_grantee_does_not_exist_yet(spark):
    statements = log(
        create("ROLE", "TUTOR"),
        grant_privilege("TUTOR", "SELECT", "ALL", "TABLE", "courses"),
        create("SCHEMA", "courses", "campus"),
        grant_privilege("TUTOR", "SELECT", "FUTURE", "TABLE", "courses"),
        grant_role("TUTOR", "USER", "tom"),
    )
    assert rows(grants.dangling_grants(statements)) == [
        (2, "OBJECT", "SCHEMA", "courses", 3),
        (5, "GRANTEE", "USER", "tom", None),
    ]


def test_redundant_grants_exclude_one_grant_per_role_cycle(spark):
    user_roles = make_df("user_name string, role_name string", *zip("uuuv", "ABCC"))
    edges = make_df(
        "role_name string, inherits string", ("A", "B"), ("B", "A"), ("B", "C")
    )
    assert rows(rights.redundant_role_grants(user_roles, edges)) == [
        ("u", "B", "A"),
        ("u", "C", "A"),
    ]


def test_role_listing_includes_unassigned_roles(spark):
    statements = log(
        *(create("ROLE", name) for name in ("DB_Admin", "admin", "idle", "idle")),
        *[grant_role("DB_Admin", "USER", "ana")] * 2,
        grant_role("admin", "ROLE", "DB_Admin"),
        grant_role("admin", "ROLE", "admin"),
        grant_role("ghost", "USER", "ana"),
        grant_role("idle", "USER", None),
    )
    assert rows(grants.role_listing(statements, "%_admin").drop("created_at")) == [
        ("DB_Admin", 1, 0, 1, True),
        ("admin", 0, 2, 1, False),
        ("idle", 0, 0, 0, False),
    ]
    matching_roles = grants.role_listing(statements, "I%", only_matching=True)
    assert rows(matching_roles, "role_name") == [("idle",)]
