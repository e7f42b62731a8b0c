SELECT 'emir' AS regime, * EXCLUDE (payload) FROM emir_bronze
UNION ALL
SELECT 'mifir', * EXCLUDE (payload) FROM mifir_bronze
