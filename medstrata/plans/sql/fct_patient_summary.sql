-- Per patient group: visits, spend and latest visit over the staged tables.
SELECT * FROM @mart[raw_patients | raw_visits]
