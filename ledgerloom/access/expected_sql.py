"""Independent DuckDB SQL reference implementations for testing the access queries."""

USER_GRANTS = """
SELECT grantee_name AS user_name, object_name AS role_name, min(seq) AS granted_seq,
       arg_min(ts, seq) AS granted_at, count(*) AS statement_count
FROM access_statements
WHERE verb = 'GRANT_ROLE' AND grantee_kind = 'USER' AND grantee_name IS NOT NULL GROUP BY ALL
"""

_EDGES_CTE = """edges AS (
    SELECT DISTINCT grantee_name AS role_name, object_name AS inherits FROM access_statements
    WHERE verb = 'GRANT_ROLE' AND grantee_kind = 'ROLE' AND grantee_name IS NOT NULL
)"""

ROLE_CLOSURE = f"""
WITH RECURSIVE {_EDGES_CTE}, paths(user_name, role_name, route) AS (
    SELECT user_name, role_name, [role_name] FROM ({USER_GRANTS})
    UNION ALL
    SELECT user_name, inherits, list_append(route, inherits)
    FROM paths JOIN edges USING (role_name) WHERE NOT list_contains(route, inherits)
)
SELECT user_name, role_name, CAST(min(len(route)) - 1 AS INTEGER) AS hops FROM paths GROUP BY ALL
"""

ROLE_CYCLES = f"""
WITH RECURSIVE {_EDGES_CTE}, reach(origin, role_name) AS (
    FROM edges UNION SELECT origin, inherits FROM reach JOIN edges USING (role_name)
)
SELECT there.origin AS role_name, min(there.role_name) AS circle_name, count(*) AS circle_size
FROM reach AS there JOIN reach AS back
  ON back.origin = there.role_name AND back.role_name = there.origin
GROUP BY there.origin
"""

_OBJECTS_CTE = """objects AS (
    SELECT object_kind, object_name, parent_name, seq FROM access_statements WHERE verb = 'CREATE'
    QUALIFY seq = min(seq) OVER (PARTITION BY object_kind, object_name)
)"""

EFFECTIVE_PRIVILEGES = f"""
WITH {_OBJECTS_CTE}
SELECT DISTINCT held.user_name, g.privilege_name, o.object_kind, o.object_name
FROM access_statements AS g
JOIN objects AS o ON o.object_kind = g.object_kind AND CASE g.grant_scope
    WHEN 'OBJECT' THEN o.object_name = g.object_name AND o.seq < g.seq
    WHEN 'ALL' THEN o.parent_name = g.object_name AND o.seq < g.seq
    WHEN 'FUTURE' THEN o.parent_name = g.object_name AND o.seq > g.seq END
JOIN ({ROLE_CLOSURE}) AS held ON held.role_name = g.grantee_name
WHERE g.verb = 'GRANT_PRIVILEGE' AND g.grantee_kind = 'ROLE' AND g.privilege_name IS NOT NULL
"""

TABLE_READERS = f"""
WITH {_OBJECTS_CTE}, rights AS MATERIALIZED ({EFFECTIVE_PRIVILEGES}), placed AS (
    SELECT t.object_name AS table_name, t.parent_name AS schema_name, s.parent_name AS database_name
    FROM objects AS t
    LEFT JOIN objects AS s ON s.object_kind = 'SCHEMA' AND s.object_name = t.parent_name
    WHERE t.object_kind = 'TABLE'
), usable AS (
    FROM rights WHERE privilege_name IN ('USAGE', 'ALL PRIVILEGES')
)
SELECT placed.*, count(DISTINCT t.user_name) AS granted_users,
       count(DISTINCT d.user_name) AS reading_users, granted_users - reading_users AS blocked_users
FROM placed
LEFT JOIN rights AS t ON t.object_kind = 'TABLE' AND t.object_name = table_name
    AND t.privilege_name IN ('SELECT', 'ALL PRIVILEGES')
LEFT JOIN usable AS s
  ON s.object_kind = 'SCHEMA' AND s.object_name = schema_name AND s.user_name = t.user_name
LEFT JOIN usable AS d
  ON d.object_kind = 'DATABASE' AND d.object_name = database_name AND d.user_name = s.user_name
GROUP BY 1, 2, 3
"""

DANGLING_GRANTS = f"""
WITH {_OBJECTS_CTE}, grants AS (
    FROM access_statements WHERE verb IN ('GRANT_ROLE', 'GRANT_PRIVILEGE')
), mentions(seq, named_as, object_kind, object_name) AS (
    SELECT seq, 'GRANTEE', grantee_kind, grantee_name FROM grants
    UNION ALL
    SELECT seq, 'OBJECT',
           CASE WHEN verb = 'GRANT_ROLE' OR coalesce(grant_scope, '') NOT IN ('ALL', 'FUTURE')
                    THEN object_kind
                WHEN object_kind = 'TABLE' THEN 'SCHEMA'
                WHEN object_kind = 'SCHEMA' THEN 'DATABASE' END,
           object_name
    FROM grants
)
SELECT mentions.*, objects.seq AS created_seq
FROM mentions LEFT JOIN objects USING (object_kind, object_name)
WHERE object_kind IS NOT NULL AND object_name IS NOT NULL
  AND (objects.seq < mentions.seq) IS NOT TRUE
"""

REDUNDANT_ROLE_GRANTS = f"""
WITH RECURSIVE {_EDGES_CTE}, reach(origin, role_name) AS (
    FROM edges UNION SELECT origin, inherits FROM reach JOIN edges USING (role_name)
), direct AS ({USER_GRANTS})
SELECT user_name, own.role_name, min(other.role_name) AS implied_by
FROM direct AS own JOIN direct AS other USING (user_name)
JOIN reach AS there ON there.origin = other.role_name AND there.role_name = own.role_name
LEFT JOIN reach AS back ON back.origin = own.role_name AND back.role_name = other.role_name
WHERE back.origin IS NULL OR other.role_name < own.role_name
GROUP BY ALL
"""

ROLE_LISTING = """
WITH given AS (FROM access_statements WHERE verb = 'GRANT_ROLE')
SELECT *,
    (SELECT count(DISTINCT grantee_name) FROM given
     WHERE object_name = role_name AND grantee_kind = 'USER') AS assigned_to_users,
    (SELECT count(DISTINCT grantee_name) FROM given
     WHERE object_name = role_name AND grantee_kind = 'ROLE') AS granted_to_roles,
    (SELECT count(DISTINCT object_name) FROM given
     WHERE grantee_name = role_name AND grantee_kind = 'ROLE') AS granted_roles,
    regexp_full_match(role_name, '(?s).+[aA][dD][mM][iI][nN]') AS matches_pattern
FROM (
    SELECT object_name AS role_name, arg_min(ts, seq) AS created_at FROM access_statements
    WHERE verb = 'CREATE' AND object_kind = 'ROLE' GROUP BY ALL
)
"""
