-- Distinct values of each dimension of the bulk extract, NULL included, with row counts.
WITH d AS (
    SELECT 'dataset' AS dimension, dataset AS value FROM eurostat_wide
    UNION ALL SELECT 'freq', freq FROM eurostat_wide
    UNION ALL SELECT 'indic_bt', indic_bt FROM eurostat_wide
    UNION ALL SELECT 'indic', indic FROM eurostat_wide
    UNION ALL SELECT 'indic_is', indic_is FROM eurostat_wide
    UNION ALL SELECT 'size_emp', size_emp FROM eurostat_wide
    UNION ALL SELECT 'nace_r2', nace_r2 FROM eurostat_wide
    UNION ALL SELECT 's_adj', s_adj FROM eurostat_wide
    UNION ALL SELECT 'unit', unit FROM eurostat_wide
    UNION ALL SELECT 'geo', geo FROM eurostat_wide
)
SELECT dimension, value, count(*) AS rows FROM d GROUP BY dimension, value
