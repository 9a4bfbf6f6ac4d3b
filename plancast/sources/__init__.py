"""Sources: landed extract tables and raw workbooks."""
