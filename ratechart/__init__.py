"""Control charts for rates reported across an organisation hierarchy, built on PySpark."""

from ratechart.spec import DEFAULT_SPEC, ChartSpec

__all__ = ["DEFAULT_SPEC", "ChartSpec"]
