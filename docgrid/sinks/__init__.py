"""Writers for warehouse tables, CSV exports and relational databases."""
