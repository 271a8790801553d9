"""Raw-table readers with declared schemas, and sinks."""

from loadcast.sources.sinks import is_complete, materialize, output_path, write_table
from loadcast.sources.tables import SCHEMAS, WEATHER_MEASURES, read_table, require_columns

__all__ = [
    "SCHEMAS", "WEATHER_MEASURES", "read_table", "require_columns",
    "is_complete", "materialize", "output_path", "write_table",
]
