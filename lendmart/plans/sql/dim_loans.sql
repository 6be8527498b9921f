-- Each loan's latest terms.
SELECT * EXCLUDE (is_latest) FROM loan_versions WHERE is_latest
