-- The first five rows of a view or table named report_sheet.
SELECT * EXCLUDE (row_no, run_label) FROM report_sheet WHERE row_no <= 5
