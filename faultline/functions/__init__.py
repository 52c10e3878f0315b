"""Column expressions shared by the operators; all run inside the JVM."""

from faultline.functions import exact, fmt, json, text

__all__ = ["exact", "fmt", "json", "text"]
