"""Readers and writers: table folders, topics, files, JDBC and wide-column copies."""
