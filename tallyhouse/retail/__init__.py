"""The retail job: its feeds, business rules, star schema and entry points."""
