WITH cells AS ${warehouse_cells}
SELECT id.table_name, id.column_name, * EXCLUDE (id, total_length) FROM ${profiles}
