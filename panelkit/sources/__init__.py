"""Reading feeds and writing snapshots, tables, extracts and documents."""
