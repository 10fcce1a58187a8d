"""Reading and writing: declared schemas, warehouse tables, text, JDBC, documents."""
