"""Readers and writers: table folders, the form service, SQL databases and text exports."""
