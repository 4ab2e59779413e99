"""Readers and writers: declared extract schemas, snapshots, workbooks."""
