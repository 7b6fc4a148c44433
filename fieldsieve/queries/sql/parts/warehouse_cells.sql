-- Every text and integer cell of the warehouse tables, identified by table, column and type.
WITH as_json AS (
    SELECT 'region' AS table_name, to_json(t) AS doc FROM region t
    UNION ALL SELECT 'nation', to_json(t) FROM nation t
    UNION ALL SELECT 'customer', to_json(t) FROM customer t
    UNION ALL SELECT 'supplier', to_json(t) FROM supplier t
    UNION ALL SELECT 'part', to_json(t) FROM part t
    UNION ALL SELECT 'orders', to_json(t) FROM orders t
    UNION ALL SELECT 'lineitem', to_json(t) FROM lineitem t
    UNION ALL SELECT 'events', to_json(t) FROM events t
), kinds AS (
    FROM (VALUES ('VARCHAR', 'string'), ('INTEGER', 'int'), ('BIGINT', 'bigint')) AS kinds(data_type, kind)
)
SELECT {'table_name': table_name, 'column_name': column_name, 'data_type': kind} AS id,
    doc ->> column_name AS text
FROM as_json JOIN information_schema.columns USING (table_name) JOIN kinds USING (data_type)
