"""Sources and sinks: landed tables, the upload manifest, workbook cells and report files."""
