"""Sales pipeline that builds typed tables, a star schema and analytics from JSON feeds."""
