"""Register a warehouse's tables and views in the session catalog."""

from marketmill import schemas
from marketmill.jobs import tables, views
from marketmill.sources.catalog import Warehouse
from marketmill.sources.files import Folder


def attach_warehouse(warehouse: Warehouse, processed: bool = False) -> Warehouse:
    """Create any missing catalog entries so that a new session can query data written by an earlier one.

    If ``processed`` is true, also register the cleaned datasets that have a ``_SUCCESS`` marker, which requires
    listing their date partitions.
    """
    warehouse.create_namespaces()
    for table in tables.ALL:
        warehouse.serve(table)
    for view in views.VIEWS:
        if not warehouse.has("analytics", view):
            views.publish_view(warehouse, view)
    if processed:
        for name in schemas.UPLOAD_SCHEMAS:
            path = warehouse.path("processed", name)
            if not warehouse.has("processed", name) and Folder(
                warehouse.spark, path
            ).exists("_SUCCESS"):
                warehouse.register(name, path)
    return warehouse
