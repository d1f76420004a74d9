"""cellload: load sharded, pipe-delimited retail data into wide-column cell tables with Spark."""

from .spec import Column, TableSpec
from .tables import SPECS, position_keyed, spec

__all__ = ["Column", "TableSpec", "SPECS", "position_keyed", "spec"]
