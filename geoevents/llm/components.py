"""Connected components and saved tables, under the names by which the corpus operators know them."""

from geoevents.operators.components import components, saved

__all__ = ["components", "saved"]
