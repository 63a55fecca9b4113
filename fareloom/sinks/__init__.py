"""Writers for file directories, warehouse tables, keyed tables and relational databases."""
