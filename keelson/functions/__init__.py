"""Reusable Column expressions. Everything here stays JVM-side (no Python UDFs)."""
