"""Open a table written by a job, resolving the table class from its metadata."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from weekone.sources.clustered import ClusteredTable, RecentRows
from weekone.sources.folders import Folder
from weekone.sources.tables import METADATA_FILE, DatedTable, KeyedTable, Table

_TABLE_CLASSES = {
    cls.__name__: cls
    for cls in (Table, KeyedTable, DatedTable, ClusteredTable, RecentRows)
}


def find_table(spark: SparkSession, location: str) -> Table | None:
    """Open the table at ``location`` with the class that wrote it, or return None if not found."""
    folder = Folder(spark, location)
    metadata_path = f"{max(folder.entries(), default='')}/{METADATA_FILE}"
    if not (metadata_path.startswith("load=") and folder.has(metadata_path)):
        return None
    metadata = json.loads(folder.read_text(metadata_path))
    table_kwargs = metadata.get("kind", {"name": Table.__name__})
    table_class = _TABLE_CLASSES[table_kwargs.pop("name")]
    return table_class(
        spark, location, StructType.fromDDL(metadata["schema"]), **table_kwargs
    )


def require_table(spark: SparkSession, location: str) -> Table:
    """Like :func:`find_table`, but raise ``FileNotFoundError`` if there is no table."""
    table = find_table(spark, location)
    if table is None:
        raise FileNotFoundError(f"there is no stored table at {location}")
    return table
