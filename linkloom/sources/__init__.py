"""Data I/O: schema definitions, table directories, text files and relational databases."""
