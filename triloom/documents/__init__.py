"""Query and update document collections whose fields may be missing or array-valued."""
