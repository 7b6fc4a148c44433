-- The name of the column `level`.
CASE level
    WHEN 'L1' THEN '公开或低敏数据' WHEN 'L2' THEN '内部一般数据'
    WHEN 'L3' THEN '敏感数据' WHEN 'L4' THEN '高敏感或重要数据' ELSE level
END
