"""Window frames."""

from pyspark.sql import Window, WindowSpec


def cumulative_window(ordered_window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row, excluding later ties."""
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
