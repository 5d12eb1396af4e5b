"""Readers and writers: landing areas, manifests, warehouse tables, scratch space and JDBC."""
