"""Writers for warehouse tables, text files and external databases."""
