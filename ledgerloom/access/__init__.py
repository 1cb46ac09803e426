"""Role memberships and privileges derived from `CREATE` and `GRANT` statements."""
