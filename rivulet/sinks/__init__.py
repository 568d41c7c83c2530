"""Outputs: text files, key-value hashes, search indexes, message topics, JDBC tables, custom writers."""
